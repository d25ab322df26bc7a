"""What the trained text models share: their training rows and their optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def training_ids(labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` random documents of each label that are not held out, the same ones on every run.

    ``labels`` has one row per document, ``doc_id`` and the label; a
    document with two labels counts for the smaller.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min(label).alias(label))
    rank = [F.xxhash64("doc_id"), F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for group in ([F.col(label), part], [F.col(label)]):  # first in 64 parts, so no task sees all of a frequent label
        order = Window.partitionBy(*group).orderBy(*rank)
        known = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place")
    return known


def training_rows(rows: DataFrame, chosen: DataFrame, columns: list[str]) -> DataFrame:
    """One row of each chosen document, with ``columns``, however many rows have its id.

    Each task reduces its rows first, so the sample never exceeds the number
    of chosen documents.
    """
    order = F.struct(F.xxhash64(*columns), *columns)
    picked = rows.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min_by(F.struct(*columns), order).alias("row"))
    return picked.select("doc_id", "row.*")


class Adam:
    """Adam over named arrays, changed in place."""

    def __init__(self, values: dict[str, np.ndarray], rate: float):
        self.values, self.rate, self.step = values, rate, 0
        self.mean = {name: np.zeros_like(x) for name, x in values.items()}
        self.square = {name: np.zeros_like(x) for name, x in values.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.step)
            square = self.square[name] / (1 - 0.999**self.step)
            self.values[name] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.values[name].dtype)
