"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. A kiosk account or a tenant's
home dashboard can hold a third of all visits, so the joins that carry unaggregated
visits go through :func:`skew_join`: keys with at least ``min_rows`` rows on the large
side are found by a map-side-combined count. The large side's rows of such a key are
spread over as many salts as leave less than ``min_rows`` rows in each, by a hash of their own columns
(deterministic, so a lost task recomputes the same split), and the other side's rows of the key are
copied once per salt. Keys below the threshold keep salt 0 and join as usual.

The hot-key table is broadcast: it holds at most ``rows / min_rows`` keys, a bound that
follows from its definition rather than from the data. Which keys are salted never
changes the result, only the balance, so the table may be counted on a cheaper source
than the joined frame (for visits, the raw log's key columns) and may use a subset of
the join keys (salting every row of a hot user covers all of that user's labels).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MIN_ROWS = 1_000_000

_SALT = "_salt"
_SALTS = "_salts"


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keys of ``df`` that hold at least ``min_rows`` rows (NULL keys excluded), with their number of salts."""
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        df.where(not_null)
        .groupBy(*keys)
        .count()
        .where(F.col("count") >= F.lit(min_rows))
        .select(*keys, (F.floor(F.col("count") / F.lit(min_rows)) + 1).cast("int").alias(_SALTS))
    )


def _salted(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salt = F.coalesce(F.pmod(row_hash, F.col(_SALTS)), F.lit(0)).cast("int")
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(_SALT, salt).drop(_SALTS)


def _replicated(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)
    return df.join(F.broadcast(hot), list(keys), "left").withColumn(_SALT, F.explode(salts)).drop(_SALTS)


def skew_join(
    large: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_rows: int = DEFAULT_MIN_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``large.join(other, on, how)`` with the hot keys of ``large`` salted.

    ``how`` is one of ``inner``, ``left``, ``left_semi`` or ``left_anti``, with ``large``
    on the left. Each left row keeps exactly one salt and meets every right row of its
    key, so the result equals the plain join, unmatched left rows included. ``hot``
    is a precomputed :func:`hot_keys` table over some of the join keys; by default the
    keys are counted on ``large`` itself.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for skew_join: {how}")
    keys = list(on)
    if hot is None:
        hot = hot_keys(large, keys, min_rows)
    hot_cols = [c for c in hot.columns if c != _SALTS]
    if not set(hot_cols) <= set(keys):
        raise ValueError("hot-key columns must be join keys")
    left = _salted(large, hot, hot_cols)
    right = _replicated(other, hot, hot_cols)
    return left.join(right, keys + [_SALT], how).drop(_SALT)


def skew_left_join_right_hot(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    min_rows: int = DEFAULT_MIN_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, on, "left")`` when the hot keys are on the right side.

    The matched pairs come from a salted inner join (right rows spread, left rows of
    hot keys copied per salt); left rows without any match come from an anti join
    against the right side's distinct keys. Together they equal the left outer join
    exactly: a left row never appears once per salt.
    """
    keys = list(on)
    matched = skew_join(right, left, keys, "inner", min_rows, hot)
    right_keys = right.select(*keys).distinct()
    unmatched = left.join(right_keys, keys, "left_anti")
    extra = [c for c in right.columns if c not in keys]
    for c in extra:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))
