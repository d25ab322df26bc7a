"""Mix the sources of a corpus to target weights.

Each source's share of the mix follows from its weight, whatever its size.
A source that is larger than its share loses documents, a smaller one
repeats them: with ``rate`` as target over size, every document is taken
``floor(rate)`` times, and once more with the fraction as probability.  The
draw is a hash of the document's id and text, its number among equal rows and
a seed, so reruns agree.  A few long
documents can move a small source far off its target, so several seeds are
tried for each source and the one that comes nearest is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.operators.scan import Scan, ordered_scan
from fleetstream.session import materialize
from fleetstream.sources.tables import table_path

#: A source may be repeated this often at most.
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
#: Seeds that are tried for each source.
SEEDS = 16


def word_count(text: Column | str = "text") -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources take the weights in turn, in code-point order with null last,
    and share the sum of all sizes.  No target exceeds ``max_repeats`` times
    its source; what a source can't take is shared by the others.  Sorted by
    capacity over weight, the sources that reach their limit come first, so
    one running sum settles all of them.  The windows below see one row per
    source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, after, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after)).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    return levels.withColumn("level", level).select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"))


def copies(source_size: Column, target: Column, seed: Column) -> Column:
    """How often the mix takes a document, from its ``key`` and ``nth``."""
    rate = F.when(source_size > 0, target / source_size).otherwise(0.0)
    draw = F.xxhash64("key", "nth", seed).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def source_plan(sized: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``of, source_size, target, seed`` per source, from rows of ``key, nth, source, size``."""
    targets = source_targets(sized).withColumnRenamed("source", "of")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
    taken = [F.sum(F.col("size") * copies(F.col("source_size"), F.col("target"), F.lit(seed))) for seed in range(seeds)]
    misses = F.array(*(F.struct(F.abs(words - F.col("target")).alias("miss"), F.lit(seed).alias("seed")) for seed, words in enumerate(taken)))
    return joined.groupBy("of", "source_size", "target").agg(F.array_min(misses)["seed"].alias("seed"))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("key", F.xxhash64("doc_id", "text", "source"))


def _sizes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's size, and the keys that several rows have."""
    sized = materialize(_keyed(documents.select("doc_id", "text", "source")).select("key", "doc_id", "source", word_count().alias("size")), "sizes")
    return sized, materialize(sized.groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("repeated")), "repeated")


def _numbered(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows with ``nth``, their number among rows with the same key, in any order.

    Only repeated rows are sorted for it, spread over all tasks.
    """
    if repeated.isEmpty():
        return rows.withColumn("nth", F.lit(1).cast("bigint"))
    marked = rows.join(repeated, "key", "left")
    single = marked.where("repeated IS NULL").drop("repeated").withColumn("nth", F.lit(1).cast("bigint"))
    several = marked.where("repeated").withColumn("place", F.monotonically_increasing_id()).withColumn("one", F.lit(1))
    counted = ordered_scan(several, ["place"], [Scan("nth", "one", "sum_upto")], segment_cols=["key"], keep_cols=rows.columns)
    return single.unionByName(counted.select(single.columns))


def plan_mix(documents: DataFrame) -> DataFrame:
    """Per document, its size, its source's size and target, and the words that the mix takes from it."""
    sized, repeated = _sizes(documents)
    sized = _numbered(sized, repeated)
    joined = sized.join(source_plan(sized), F.col("source").eqNullSafe(F.col("of")))
    taken = F.col("size") * copies(F.col("source_size"), F.col("target"), F.col("seed"))
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its columns and ``copy``, counted from 1."""
    sized, repeated = _sizes(documents)
    rows = _numbered(_keyed(documents.select("doc_id", "text", "source", F.struct("*").alias("row"))).select("key", "row"), repeated)
    joined = rows.join(source_plan(_numbered(sized, repeated)), F.col("row.source").eqNullSafe(F.col("of")))
    taken = joined.withColumn("copies", copies(F.col("source_size"), F.col("target"), F.col("seed"))).where("copies > 0")
    columns = [F.col("row")[name].alias(name) for name in documents.columns if name != "copy"]
    return taken.select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the ``documents`` table."""
    return plan_mix(spark.read.parquet(table_path(data_dir, "documents")))
