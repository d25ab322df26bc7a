"""Find test passages in training text with a positional inverted index.

Each part of the corpus gets an index of its own: for every word the places
where it stands.  The parts are stored in the shared folder and can be
searched for any number of test sets.  A phrase is found by starting from
the places of its rarest word, moved back by the word's offset in the
phrase, and keeping those where the next rarest words stand at their own
offsets.  With some slack in the offsets, the same search finds passages
whose words were moved a little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.words import ALPHANUMERIC, Texts, per_pass
from fleetstream.session import materialize
from fleetstream.sources.tables import table_path

#: Consecutive words of a test item that count as a passage.
WINDOW = 10
#: Free places between the texts of a part, so that no phrase reaches from one into the next.
GAP = 64
#: Words of test items that are searched for at once and sent to every task.
QUERY_WORDS = 100_000
_PART_BYTES = 4 << 20


def build_index(documents: DataFrame) -> DataFrame:
    """One row per part of the corpus: its documents and, packed, its words in hash order with their places.

    A null text has no words.
    """

    def index(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = Texts(rows.column("text"), lower=True).words(ALPHANUMERIC)
        place = np.arange(len(words.start)) + words.text * GAP
        order = np.argsort(words.hashes, kind="stable")
        terms, starts = np.unique(words.hashes[order], return_index=True)
        columns = [[uuid4().hex], [rows.column("doc_id").to_pylist()], [words.counts.tolist()], [terms.tobytes()], [starts.astype(np.int32).tobytes()], [place[order].astype(np.int32).tobytes()]]
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    names = ["part", "doc_ids", "n_words", "terms", "starts", "places"]
    schema = "part string, doc_ids array<bigint>, n_words array<bigint>, terms binary, starts binary, places binary"
    return materialize(documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(index, limit=_PART_BYTES), schema), "postings")


@dataclass
class Phrases:
    """Windows of test items: ``words[i, :length[i]]`` are the hashes of window ``i``, which item ``item[i]`` holds."""

    items: list[str | None]
    item: np.ndarray
    length: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        words = Texts(pa.array([text for _, text in items], pa.string()), lower=True).words(ALPHANUMERIC)
        counts = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), counts)
        start = words.first[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        padded = np.concatenate([words.hashes, np.zeros(window, np.uint64)])
        return cls([name for name, _ in items], item, np.minimum(words.counts[item], window), padded[start[:, None] + np.arange(window)])


def phrase_places(places: list[np.ndarray], slack: int = 0) -> np.ndarray:
    """Where a phrase starts, given the sorted places of each of its words.

    Every word must stand within ``slack`` of its own offset.
    """
    order = sorted(range(len(places)), key=lambda i: len(places[i]))
    start = places[order[0]] - order[0]
    for offset in order[1:]:
        wanted = start + offset
        next_place = np.searchsorted(places[offset], wanted - slack)
        inside = next_place < len(places[offset])
        start = start[inside]
        start = start[places[offset][next_place[inside]] <= wanted[inside] + slack]
        if not len(start):
            break
    return start


def _search(phrases: Phrases, slack: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, number = np.unique(phrases.words, return_inverse=True)
        number = number.reshape(phrases.words.shape)
        unused = np.arange(phrases.words.shape[1]) >= phrases.length[:, None]
        for batch in batches:
            for part in batch.to_pylist():
                terms, starts, places = np.frombuffer(part["terms"], np.uint64), np.frombuffer(part["starts"], np.int32), np.frombuffer(part["places"], np.int32)
                if len(terms):
                    at = np.searchsorted(terms, vocabulary).clip(max=len(terms) - 1)
                    known = terms[at] == vocabulary
                    ends = np.append(starts[1:], len(places))
                    first = np.cumsum([0, *(n + GAP for n in part["n_words"])])
                    yield from hits(part["part"], np.flatnonzero((known[number] | unused).all(axis=1)), lambda i, at=at, starts=starts, ends=ends, places=places: places[starts[at[i]] : ends[at[i]]], number, first)

    def hits(part: str, windows: np.ndarray, postings: Callable[[int], np.ndarray], number: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for i in windows:
            length = int(phrases.length[i])
            start = phrase_places([postings(n) for n in number[i, :length]], slack)
            if len(start):
                found.setdefault(int(phrases.item[i]), []).append((start[:, None] + np.arange(length)).ravel())
        for item, covered in found.items():
            place = np.unique(np.concatenate(covered))
            document = np.searchsorted(first, place, "right") - 1
            breaks = np.flatnonzero((np.diff(place) > 1) | (np.diff(document) > 0)) + 1
            begin, end = np.concatenate([[0], breaks]), np.append(breaks, len(place)) - 1
            offset = first[document[begin]]
            yield pa.record_batch([pa.array([part] * len(begin)), pa.array(document[begin]), pa.array([phrases.items[item]] * len(begin), pa.string()), pa.array(place[begin] - offset), pa.array(place[end] - offset)], ["part", "place", "item_id", "first", "last"])

    return run


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """``part, place, item_id, first, last``: runs of document words that windows of an item cover.

    ``place`` is the document's number in its part.  An item with fewer than
    ``window`` words is one window, and one without words never matches.
    The items go to the tasks in blocks of ``QUERY_WORDS``.  The passages of a
    block are written before the next one is read, so a test set of any size
    needs little memory.
    """
    if window + slack >= GAP:
        raise ValueError(f"window and slack must stay below {GAP}")
    found, block, size = None, [], 0

    def search(block: list[tuple[str | None, str | None]]) -> DataFrame:
        return materialize(index.mapInArrow(_search(Phrases.of(block, window), slack), "part string, place bigint, item_id string, first bigint, last bigint"), "passages")

    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "") // 2
        if size >= QUERY_WORDS:
            found = found.union(search(block)) if found else search(block)
            block, size = [], 0
    return found.union(search(block)) if found else search(block)


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Per document: ``n_words``, the number ``n_hit`` that stand in a test passage, and the ids of those items.

    Items without an id count for ``n_hit`` but can't be named.  Repeated
    rows are judged one by one.
    """
    index = build_index(documents)
    passages = find_passages(index, items, window, slack)
    words = F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))))
    hit = passages.groupBy("part", "place").agg(words.cast("bigint").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.select("part", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "row")).select("part", F.col("place").cast("bigint"), "row.*")
    return rows.join(hit, ["part", "place"], "left").select(
        F.col("doc_ids").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without those that hold a test passage.

    The text decides, by its hash, so ids may be null or repeated.
    """
    text = F.xxhash64(documents["text"])
    hit = contamination(documents.select(text.alias("doc_id"), "text"), items, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_text")).distinct()
    return documents.join(hit, text == F.col("hit_text"), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    found = contamination(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
