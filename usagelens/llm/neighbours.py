"""Each row together with the next one in the order of an id, without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids drawn for each range: more make the ranges more even.
DRAWN_PER_RANGE = 8


def _starts(rows: DataFrame, key: str, ranges: int) -> list[int]:
    """First ids of about ``ranges`` ranges that hold about as many rows each.

    They are the least id and every DRAWN_PER_RANGE-th of a drawn number of ids.
    """
    ids = rows.select(F.col(key).alias("id")).where("id IS NOT NULL")
    drawn = ids.orderBy(F.xxhash64("id"), "id").limit(DRAWN_PER_RANGE * ranges).collect()
    least = ids.agg(F.min("id")).first()[0]
    return sorted({least, *sorted(r["id"] for r in drawn)[DRAWN_PER_RANGE::DRAWN_PER_RANGE]} - {None})


def with_next(rows: DataFrame, key: str, columns: list[str], ranges: int, derived: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``next_<column>`` from the row that follows in the order of ``key``.

    The last row is followed by the first. Rows are dealt into ranges of ids, and the first
    row of each range is also a guest at the end of the range before it. Rows with equal ids
    follow each other in the order of ``columns``; rows without an id are left out. ``derived`` columns are
    computed once the rows have moved, so only what they are made from is shuffled, and have their
    next as well.
    """
    rows, derived = rows.where(F.col(key).isNotNull()), derived or {}
    names = [*columns, *derived]
    starts = _starts(rows, key, ranges)
    if not starts:
        return rows.withColumns(derived).withColumns({f"next_{c}": F.col(c) for c in names})
    known = F.array(*[F.lit(s) for s in starts])
    own = F.size(F.filter(known, lambda s: s <= F.col(key))) - 1
    homes = F.array(F.struct(own.alias("range"), F.lit(0).alias("guest")))
    before = F.when(own == 0, len(starts) - 1).otherwise(own - 1)
    guest = F.array(F.struct(before.alias("range"), F.lit(1).alias("guest")))
    homes = F.when(F.array_contains(known, F.col(key)), F.concat(homes, guest)).otherwise(homes)
    placed = rows.withColumn("_home", F.explode(homes)).withColumn("_range", F.col("_home.range")).repartition("_range")
    order = Window.partitionBy("_range").orderBy("_home.guest", key, *columns)
    following = placed.withColumns(derived).withColumns({f"next_{c}": F.lead(c).over(order) for c in names})
    return following.where("_home.guest = 0").drop("_home", "_range")
