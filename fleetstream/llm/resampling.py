"""Importance resampling: draw documents that look like a target collection.

Texts are described by how often their runs of one to three words fall into
each of a fixed number of buckets.  A bucket that is more frequent in the
target than in the corpus has a positive gain.  A document's weight is the
sum of the gains of its runs; with Gumbel noise added, the highest scores are
a random draw in proportion to the weights.

A run's bucket is its CRC-32 modulo the number of buckets.  A CRC is an XOR
of one contribution per byte, which depends on the byte and its distance from
the end.  The contributions come from a table and are combined for all runs
of many documents at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.words import ALPHANUMERIC, Texts, passes
from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.session import materialize
from fleetstream.sources.tables import table_path

BUCKETS = 10_000
#: The longest run of words that counts as a feature.
LONGEST = 3
#: Bytes that one block of the table covers; longer spans are folded block by block.
BLOCK = 64
#: Bytes of spans that are combined in one go; they need about 40 times as much memory.
SPAN_BYTES = 2 << 20


def _position_table() -> tuple[np.ndarray, np.ndarray]:
    """Contributions by distance from the end and byte, and the constant of each length up to a block.

    The constant is the CRC of as many zero bytes: what the start value and
    the final inversion add.
    """
    constants = np.array([zlib.crc32(bytes(size)) for size in range(BLOCK + 1)], np.uint32)
    table = [[zlib.crc32(bytes([byte]) + bytes(distance)) for byte in range(256)] for distance in range(BLOCK)]
    return np.array(table, np.uint32) ^ constants[1:, None], constants


_TABLE, _CONSTANTS = _position_table()


def crc32_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each stretch ``data[start:end]``; none may be empty."""
    if len(start) > 1 and (end - start).sum() > SPAN_BYTES:
        half = len(start) // 2
        return np.concatenate([crc32_spans(data, start[:half], end[:half]), crc32_spans(data, start[half:], end[half:])])
    blocks = (end - start + BLOCK - 1) // BLOCK
    last = np.cumsum(blocks) - 1
    # Only the first block of a span may be short, so that all others have the same length.
    block_end = np.repeat(end, blocks) - BLOCK * (np.repeat(last, blocks) - np.arange(blocks.sum()))
    size = np.minimum(BLOCK, block_end - np.repeat(start, blocks))
    after = np.cumsum(size)
    distance = np.repeat(after, size) - 1 - np.arange(size.sum())
    parts = _TABLE[distance, data[np.repeat(block_end, size) - 1 - distance]]
    parts = np.bitwise_xor.reduceat(parts, after - size) if len(parts) else parts
    first = last - blocks + 1
    value = parts[first] ^ _CONSTANTS[size[first]]
    longer = np.flatnonzero(blocks > 1)
    step = 1
    while len(longer):
        # What came before acts on a further block like four bytes XORed to its beginning.
        state = ~value[longer]
        carried = np.zeros(len(longer), np.uint32)
        for i in range(4):
            carried ^= _TABLE[BLOCK - 1 - i, (state >> np.uint32(8 * i)) & np.uint32(255)]
        value[longer] = ~(carried ^ parts[first[longer] + step])
        step += 1
        longer = longer[blocks[longer] > step]
    return value


def features(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text number and bucket of every run of one to three words, and the words of each text."""
    words = Texts(column, lower=True).words(ALPHANUMERIC)
    size = words.end - words.start
    end = np.cumsum(size + 1) - 1
    start = end - size
    joined = np.full(end[-1] + 1 if len(end) else 0, 0x20, np.uint8)  # all words, each followed by a space
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    joined[np.repeat(start, size) + inside] = words.texts.data[np.repeat(words.start, size) + inside]
    texts, found = [], []
    for more in range(LONGEST):
        whole = np.flatnonzero(words.text[: len(size) - more] == words.text[more:]) if len(size) > more else np.zeros(0, np.int64)
        texts.append(words.text[whole])
        found.append(crc32_spans(joined, start[whole], end[whole + more]) % np.uint32(buckets))
    return np.concatenate(texts), np.concatenate(found), words.counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a table's ``text`` column fall into each bucket; every task adds up its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in passes(batches):
            total += np.bincount(features(rows.column("text"), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in the target over that in the corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def noise(seed: int) -> F.Column:
    """1000 times a Gumbel value drawn from the document's id, rounded down; a null id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Per document ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw, null if it isn't drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn (rounded down), the highest scores first and, of equal
    scores, the smaller id.  There is one row per row of ``documents``;
    repeated rows share a score and may both be drawn.  Null texts count as
    empty.  Both tables need a ``text`` column, ``documents`` also
    ``doc_id``; other columns are not read.
    """
    gain = gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in passes(batches):
            text, bucket, n_words = features(rows.column("text"), buckets)
            n = np.bincount(text, minlength=rows.num_rows)
            weight = np.bincount(text, gain[bucket], rows.num_rows).astype(np.int64)  # sums of integers, exact as doubles
            yield pa.record_batch([rows.column("doc_id"), pa.array(n_words >= min_words), pa.array(n), pa.array(weight)], ["doc_id", "eligible", "n_features", "weight"])

    weighed = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(weigh, "doc_id bigint, eligible boolean, n_features bigint, weight bigint")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise(seed)).withColumn("row", F.monotonically_increasing_id()), "scores")
    drawn = scored.where("eligible").count() * percent // 100
    places = ordered_scan(scored.selectExpr("*", "-score AS lowest_first", "1L AS one"), ["lowest_first", "doc_id", "row"], [Scan("place", "one", "sum_upto")],
                          segment_cols=["eligible"], keep_cols=["n_features", "weight", "score"])
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return places.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw one in twenty of the ``documents`` table by likeness to the ``benchmark`` texts."""
    return resample(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
