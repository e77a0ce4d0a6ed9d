"""A dated history of rows that the source only offers as it is today.

The source overwrites user accounts and deletes them. Each snapshot is compared with the versions that are current in the
history, and only the differences are stored: versions that open and versions that end. Nothing
stored is rewritten, so a load costs the size of the snapshot and adds the size of its changes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.sources.runs import begin_run, runs

KEYS = ("org", "id")
# Which run opened a version. Together with the key it names the version.
_OPENED = "_opened_by"


def _changes(spark: SparkSession, path: str) -> DataFrame | None:
    found = [run.path for run in runs(spark, path) if run.complete]
    return spark.read.parquet(*found) if found else None


def _versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All versions with the day they ended, NULL while current."""
    ended = changes.where(F.col("valid_to").isNotNull()).select(*keys, _OPENED, F.col("valid_to").alias("_ended"))
    opened = changes.where(F.col("valid_to").isNull())
    return opened.join(ended, [*keys, _OPENED], "left").withColumn("valid_to", F.col("_ended")).drop("_ended")


def load_snapshot(snapshot: DataFrame, path: str, taken: dt.date, keys: Sequence[str] = KEYS) -> None:
    """Load the snapshot taken on a day into the history at ``path``.

    A version ends when its row is gone or any column differs (NULLs are equal; case and spaces count), and a
    changed row opens a new version on the same day. Unchanged rows keep theirs, so loading a snapshot again
    changes nothing. Copies of a key count once, the greatest if they differ, and rows with a NULL in the key are left out.
    Snapshots are loaded in the order of their days; an older one is refused.
    """
    spark, keys = snapshot.sparkSession, list(keys)
    earlier = runs(spark, path)
    last = max((run.note for run in earlier if run.complete), default="")
    if last > taken.isoformat():
        raise ValueError(f"the history already has the snapshot of {last}, which is later than {taken}")
    values = [c for c in snapshot.columns if c not in keys]
    now = snapshot.dropna(subset=keys).groupBy(*keys).agg(F.max(F.struct(*values)).alias("_now"))
    number = earlier[-1].number + 1 if earlier else 1
    day = F.lit(taken).cast("date")
    changes = _changes(spark, path)
    if changes is None:
        opening, ending = now, None
    else:
        current = _versions(changes, keys).where(F.col("valid_to").isNull())
        current = current.select(*keys, _OPENED, "valid_from", F.struct(*values).alias("_was"))
        both = now.join(current, keys, "full").where(~F.col("_now").eqNullSafe(F.col("_was")))
        opening = both.where(F.col("_now").isNotNull())
        ending = both.where(F.col("_was").isNotNull()).select(*keys, "valid_from", day.alias("valid_to"), _OPENED)
    opening = opening.select(*keys, "_now.*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(number).alias(_OPENED))
    found = opening if ending is None else opening.unionByName(ending, allowMissingColumns=True)
    found.write.mode("append").parquet(begin_run(spark, path, taken.isoformat()))


def read_history(spark: SparkSession, path: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every version with ``valid_from`` and ``valid_to``, which is NULL while the version is current.

    ``valid_to`` is the first day on which the version no longer held. Versions that a second snapshot of the same day
    replaced held on no day and are left out.
    """
    changes = _changes(spark, path)
    if changes is None:
        raise ValueError(f"no snapshot was loaded into {path}")
    versions = _versions(changes, list(keys)).drop(_OPENED)
    return versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def versions_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The rows as they were on a day."""
    at = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
