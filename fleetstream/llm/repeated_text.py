"""Remove long passages that a corpus repeats, inside a document or across documents.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
anywhere else.  The strings of all documents can't share one suffix index,
so they are dealt out by content: each has a *seed*, its 32-byte piece with
the lowest hash, and equal strings have equal seeds.  Neighbouring strings
mostly have the same seed and travel as one segment.  Only segments whose
seed occurs twice are fetched; a task collects all segments of some seeds
and finds the repeated strings with a run-length compressed suffix index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.run_index import MAX_BYTES, repeated_starts
from fleetstream.llm.words import Texts, per_pass
from fleetstream.session import materialize
from fleetstream.sources.tables import table_path

LENGTH = 200
_SEED = 32
#: Bytes of segments that share an index, unless one seed has more.
_INDEX_BYTES = 1 << 19
#: A seed with more different segments than this is counted string by string, as is one whose segments wouldn't fit into one index.
CROWD = 2800


def segments(texts: Texts, length: int = LENGTH) -> dict[str, np.ndarray]:
    """All strings of ``length`` bytes, as runs with equal seeds.

    Per run: its text, where in the text it starts, how many strings start
    in it, at how many places it has its seed, the hash of the seed and the
    hash of all of its bytes.
    """
    size, wide = len(texts.data), length - _SEED + 1
    sizes = np.diff(texts.offsets)
    left = np.repeat(texts.offsets[1:], sizes) - np.arange(size)
    begin = np.flatnonzero(left >= length)
    if not len(begin):
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "strings", "places", "seed", "content")}
    place = np.arange(size - _SEED + 1)
    hashes = texts.hashes(place, place + _SEED)
    lowest = hashes & ~np.uint64(0xFFFFFFFF) | place.astype(np.uint64)
    reach = 1
    while reach * 2 <= wide:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < wide:
        lowest = np.minimum(lowest[: reach - wide], lowest[wide - reach :])
    seed = (lowest[begin] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    seeds = hashes[seed]  # by content, so a long run of one character is one segment although its seeds move on
    new = np.flatnonzero(np.append(True, (seeds[1:] != seeds[:-1]) | (begin[1:] != begin[:-1] + 1)))
    strings = np.diff(np.append(new, len(begin)))
    places = np.add.reduceat(np.append(True, seed[1:] != seed[:-1]).astype(np.int64), new)
    start = begin[new]
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return {
        "text": text, "start": start - texts.offsets[text], "strings": strings, "places": places,
        "seed": seeds[new].view(np.int64), "content": texts.hashes(start, start + strings + length - 1).view(np.int64),
    }


def _list_segments(length: int, names: list[str]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = segments(Texts(rows.column("text")), length)
        return pa.record_batch([rows.column("row").take(pa.array(found["text"])) if name == "row" else pa.array(found[name]) for name in names], names)

    return run


def _fetch(length: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """The bytes of the segments that each row lists."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for data, wanted in zip(rows.column("text").cast(pa.binary()).to_pylist(), rows.column("wanted").to_pylist(), strict=True):
            out += [(x["seed"], x["content"], x["copies"], x["crowded"], data[x["start"] : x["start"] + x["strings"] + length - 1]) for x in wanted]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _FETCHED, strict=True)], ["seed", "content", "copies", "crowded", "bytes"])

    return run


_FETCHED = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())


def _search(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Over segments sorted by seed: a flag per string, packed into bits, for segments that have a repeated one."""

    def search(rows: list[dict]) -> pa.RecordBatch:
        # A segment that the corpus has more than once goes in twice, so that it meets itself.
        repeated = repeated_starts([row["bytes"] for row in rows], length, [min(row["copies"], 2) for row in rows]) if rows else []
        found = [(row["seed"], row["content"], np.packbits(flags[: len(row["bytes"]) - length + 1]).tobytes()) for row, flags in zip(rows, repeated, strict=True) if flags.any()]
        return pa.record_batch([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["seed", "content", "repeated"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for _, group in groupby((row for batch in batches for row in batch.to_pylist()), lambda row: row["seed"]):
            rows = list({row["content"]: row for row in group}.values())
            more = sum(2 * len(row["bytes"]) for row in rows)
            if size + more >= _INDEX_BYTES:
                yield search(ready)
                ready, size = [], 0
            ready += rows
            size += more
        yield search(ready)

    return run


def _count_strings(crowded: DataFrame, length: int) -> DataFrame:
    """The same flags for segments of crowded seeds, by counting every string across all tasks."""

    def hashes(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(rows.column("bytes"))
        strings = np.diff(texts.offsets) - length + 1
        row = np.repeat(np.arange(len(strings)), strings)
        place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        start = texts.offsets[row] + place
        return pa.record_batch([*(rows.column(name).take(pa.array(row)) for name in ("seed", "content", "copies")), pa.array(place), pa.array(texts.hashes(start, start + length).view(np.int64))], ["seed", "content", "copies", "place", "string"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for places in batch.column("places").to_pylist():
                row = np.zeros(max(places) + 1, bool)
                row[places] = True
                bits.append(np.packbits(row).tobytes())
            yield pa.record_batch([batch.column("seed"), batch.column("content"), pa.array(bits, pa.binary())], ["seed", "content", "repeated"])

    once = crowded.dropDuplicates(["seed", "content"])
    strings = once.mapInArrow(per_pass(hashes, "bytes"), "seed bigint, content bigint, copies bigint, place bigint, string bigint")
    often = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    places = strings.join(often, "string").groupBy("seed", "content").agg(F.collect_list("place").alias("places"))
    return places.mapInArrow(pack, "seed bigint, content bigint, repeated binary")


def _keyed(documents: DataFrame) -> DataFrame:
    """``row`` names a document by its id and text; rows equal in both share all results."""
    return documents.withColumn("row", F.xxhash64("doc_id", "text"))


def find_repeats(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """``row, marks``: where in each document strings start that also start elsewhere.

    A mark has the place of a segment and a bit for each string in it.
    """
    long = _keyed(documents.select("doc_id", "text")).where(F.octet_length("text") >= length).select("row", "text")
    seeds = long.mapInArrow(per_pass(_list_segments(length, ["seed", "places"])), "seed bigint, places bigint")
    # Written first, so that the join below reads plain shuffles, which Spark can split where a seed is frequent.
    often = materialize(seeds.groupBy("seed").agg(F.sum("places").alias("n")).where("n > 1").select("seed"), "seeds")
    columns = "row bigint, start bigint, strings bigint, seed bigint, content bigint"
    listed = long.mapInArrow(per_pass(_list_segments(length, ["row", "start", "strings", "seed", "content"])), columns)
    found = materialize(listed.join(often, "seed"), "segments")

    different = found.groupBy("seed", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "strings")).alias("at"))
    # Few segments can be many bytes, as a passage that repeats itself is one segment however long it is.
    sizes = different.groupBy("seed").agg(F.count("*").alias("n"), F.sum(F.col("at.strings") + (length - 1)).alias("bytes"))
    crowds = materialize(sizes.where((F.col("n") > crowd) | (F.col("bytes") >= MAX_BYTES)).select("seed", F.lit(True).alias("crowded")), "crowds")
    wanted = different.join(crowds, "seed", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    wanted = wanted.groupBy("at.row").agg(F.collect_list(F.struct("seed", "content", "copies", "crowded", "at.start", "at.strings")).alias("wanted"))
    fetched = long.join(wanted, "row").select("text", "wanted").mapInArrow(per_pass(_fetch(length)), "seed bigint, content bigint, copies bigint, crowded boolean, bytes binary")
    some_crowded = not crowds.isEmpty()
    if some_crowded:
        fetched = materialize(fetched, "fetched")
    repeated = fetched.where("not crowded").repartition("seed").sortWithinPartitions("seed").mapInArrow(_search(length), "seed bigint, content bigint, repeated binary")
    if some_crowded:
        repeated = repeated.union(_count_strings(fetched.where("crowded"), length))
    # Equal rows share their marks, so each place is kept once.
    marks = found.join(repeated, ["seed", "content"]).groupBy("row", "start").agg(F.first("repeated").alias("repeated"))
    return marks.groupBy("row").agg(F.collect_list(F.struct("start", "repeated")).alias("marks"))


def removed_bytes(size: int, marks: list[dict] | None, length: int = LENGTH) -> np.ndarray:
    """Per byte of a text, whether a marked string covers it."""
    starts = np.zeros(size + 1, np.int64)
    for mark in marks or ():
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(mark["repeated"], np.uint8)))
        starts[mark["start"] + bits + 1] = 1
    seen = np.cumsum(starts)
    return seen[1:] > np.concatenate([np.zeros(min(length, size), np.int64), seen[1 : max(size - length, 0) + 1]])


def _with_marks(documents: DataFrame, length: int, crowd: int) -> DataFrame:
    marks = find_repeats(documents, length, crowd).withColumnRenamed("row", "marked")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(marks, F.col("row") == F.col("marked"), "left").select("document", "marks")


def repeat_report(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Per document: its bytes, how many are removed in how many runs, and the hash of the rest.

    A null text counts as empty.  Repeated rows repeat each other's text, so
    all of it that is long enough goes.
    """

    def report(rows: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for doc_id, text, marks in zip(rows.column("doc_id").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist(), rows.column("marks").to_pylist(), strict=True):
            data = np.frombuffer(text or b"", np.uint8)
            gone = removed_bytes(len(data), marks, length)
            out.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_marks(documents.select(F.col("doc_id").cast("bigint"), "text"), length, crowd).select("document.*", "marks")
    return rows.mapInArrow(per_pass(report), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(documents: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """The documents with repeated passages cut out of their texts; characters cut in half go too.

    All documents stay, with all columns; ``n_chars``, where there is one,
    counts the new text.
    """

    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for text, marks in zip(rows.column("text").to_pylist(), rows.column("marks").to_pylist(), strict=True):
            if marks:
                data = np.frombuffer(text.encode(), np.uint8)
                text = data[~removed_bytes(len(data), marks, length)].tobytes().decode(errors="ignore")
            texts.append(text)
        return pa.record_batch([pa.array(texts, pa.string()), rows.column("document")], ["new_text", "document"])

    marked = _with_marks(documents, length, crowd)
    rest = F.struct(*(F.col("document")[name].alias(name) for name in documents.columns if name != "text") or F.lit(0).alias("none"))
    plain = marked.select(F.col("document.text").alias("text"), "marks", rest.alias("document"))
    schema = f"new_text string, document {plain.schema['document'].dataType.simpleString()}"
    changed = plain.mapInArrow(per_pass(cut), schema)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast(documents.schema["n_chars"].dataType) if "n_chars" in documents.columns else None}
    return changed.select(*((new[name] if name in new else F.col("document")[name]).alias(name) for name in documents.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table."""
    return repeat_report(spark.read.parquet(table_path(data_dir, "documents")))
