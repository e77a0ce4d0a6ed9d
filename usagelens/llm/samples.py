"""Bounded samples of labelled rows, drawn where the rows lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drawn_per_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, and all rows of a label that has fewer.

    A label's rows are counted, and a hash of ``key`` then decides on each row by itself. The number
    drawn differs from ``size`` by its square root or so, and no task ranks a label's rows.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_of"))
    chance = F.pmod(F.xxhash64(key, F.lit("drawn")), F.lit(1 << 30)) / (1 << 30)
    # A model tells the labels apart, so they are few.
    return rows.join(F.broadcast(counts), label).where(chance * F.col("_of") < size).drop("_of")
