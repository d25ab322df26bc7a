"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, and similar texts differ in few of them.  To find
all pairs within ``radius`` bits, each fingerprint is put into several
tables, each under the bits that one mask selects.  The masks cover every
pair: each bit position has a vector of ``radius + 1`` bits, and each mask
belongs to one such vector ``v`` other than zero and selects the positions
whose vector has an odd number of bits in common with ``v``.  The vectors of
``radius`` differing positions can't span the whole space, so some ``v`` is
orthogonal to all of them.  Its mask selects none of the positions, and the
pair meets in that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.components import connected_components
from fleetstream.llm.words import per_pass
from fleetstream.session import materialize
from fleetstream.sources.tables import table_path

SHINGLE = 3
RADIUS = 3
SEED = 42
#: Groups of up to this many fingerprints are compared in one task.
GROUP = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts, stops = [0, *ends[:-1]], ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, stops, strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(bits)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text; the fingerprint is a signed 64-bit number."""

    def compute(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(text or b"", shingle) for text in rows.column("text").cast(pa.binary()).to_pylist()]
        return pa.record_batch([rows.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(per_pass(compute), "doc_id bigint, fingerprint bigint")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits such that for any ``radius`` positions one mask selects none of them."""
    vectors = [bit % (2 ** (radius + 1) - 1) + 1 for bit in range(64)]
    return [sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect the same positions as all such links do, without cycles."""
    links, left, waiting = [], np.arange(len(values)), []
    while len(left) or waiting:
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
        at = waiting.pop()
        near = np.bitwise_count(values[left] ^ values[at]) <= radius
        links += [(at, int(x)) for x in left[near]]
        waiting += left[near].tolist()
        left = left[~near]
    return links


def _compare(radius: int):
    """Over rows sorted by ``key``: links within each run of equal keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([old, batch.column(name).to_numpy()]) for old, name in zip(kept, ("key", "fingerprint", "node"), strict=True)]
            cuts = np.flatnonzero(np.diff(rows[0])) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield links([x[:last] for x in rows], cuts[:-1])
            kept = [x[last:] for x in rows]
        yield links(kept, np.zeros(0, np.int64))

    def links(rows: list[np.ndarray], cuts: np.ndarray) -> pa.RecordBatch:
        found = []
        for values, nodes in zip(np.split(rows[1].view(np.uint64), cuts), np.split(rows[2], cuts), strict=True):
            if len(values) > 1:
                found += [(nodes[a], nodes[b]) for a, b in spanning_links(values, radius)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _patterns(weight: int) -> list[int]:
    """All 64-bit numbers with up to ``weight`` bits set."""
    return [_signed(sum(1 << bit for bit in bits)) for n in range(weight + 1) for bits in combinations(range(64), n)]


def links_by_midpoint(nodes: DataFrame, radius: int) -> DataFrame:
    """Links within ``radius`` bits in groups of any size, with work in proportion to the fingerprints.

    Two fingerprints are that close exactly if some number lies within half
    the radius (rounded down) of one and the rest of it of the other.  All
    fingerprints near such a number link to one that is nearest, which
    connects the same ones as all pairs would.
    """
    near = nodes.select("node", F.explode(F.array(*map(F.lit, _patterns(radius // 2)))).alias("change"), "fingerprint")
    far = nodes.select("node", F.explode(F.array(*map(F.lit, _patterns(radius - radius // 2)))).alias("change"), "fingerprint")
    middle = F.col("fingerprint").bitwiseXOR(F.col("change")).alias("middle")
    centres = near.select("node", middle).groupBy("middle").agg(F.min("node").alias("a"))
    return far.select(F.col("node").alias("b"), middle).join(centres, "middle").where("a != b").select("a", "b").distinct()


def near_links(nodes: DataFrame, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """Links between distinct fingerprints (``fingerprint, node``) that connect all within ``radius`` bits."""
    keys = F.array(*(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))) for number, mask in enumerate(covering_masks(radius))))
    keyed = nodes.select("fingerprint", "node", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(keyed.join(shared, "key"), "members")
    compared = members.where(F.col("size") <= group).select("key", "fingerprint", "node").repartition("key").sortWithinPartitions("key", "node")
    large = members.where(F.col("size") > group).select("fingerprint", "node").distinct()
    return compared.mapInArrow(_compare(radius), "a bigint, b bigint").union(links_by_midpoint(large, radius))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, group: int = GROUP) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents that chains of links within ``radius`` bits connect.

    The component has the smallest id that is reachable.  Texts without
    words, null ones too, have fingerprint 0 and link like any other.  Equal
    fingerprints count once in the search, however many documents have them.
    """
    printed = materialize(fingerprints(documents, shingle), "fingerprints")
    nodes = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    components = connected_components(near_links(nodes.where("node is not null"), radius, group))
    classes = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return printed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    Rows are numbered first and judged one by one, so a repeated row goes,
    and a document never goes because another one has the same id.  A row
    without an id stays only if its whole group has none.
    """
    rows = materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle, radius)
    ids = rows.select(F.col("row").alias("doc_id"), F.col("document.doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    first = found.join(ids, "doc_id").groupBy("component_id").agg(F.min(order)["doc_id"].alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
