"""Reading the raw tenant tables and the tenant configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens import schemas
from usagelens.functions import is_visit


class MissingColumnError(ValueError):
    """A source table lacks a column its declared schema requires."""


class SharedSourceError(ValueError):
    """Two or more tenants are configured to read from the same source location."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, cast to their declared types.

    Extra columns are ignored; a missing column raises :class:`MissingColumnError`.
    The select only names the declared columns, so the scan reads no others.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise MissingColumnError(f"{table} lacks declared column(s): {', '.join(missing)}")
    exprs = [
        f"`{f.name}`" if actual[f.name] == f.dataType else f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
    ]
    return df.selectExpr(*exprs)


def table_path(root: str, table: str) -> str:
    """Location of a warehouse table below ``root`` (one Parquet dataset per kind)."""
    physical = schemas.SOURCES[table][0] if table in schemas.SOURCES else table
    return f"{root.rstrip('/')}/{physical}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one warehouse table (all tenants, tagged by ``org``) with its declared schema.

    ``table`` is a logical name such as ``users``, which resolves to ``ab_user``.
    """
    _, schema = schemas.SOURCES[table]
    return conform(spark.read.parquet(table_path(root, table)), schema, table)


def tenant_source_scan(spark: SparkSession, root: str, table: str = "logs", tenant: str | None = None) -> DataFrame:
    """Read a raw table typed by its declared schema, optionally for one tenant only.

    Slugs stay text even when all digits, so the tenant predicate compares strings and
    prunes Parquet row groups or ``org=`` partition folders.
    """
    df = read_source(spark, root, table)
    if tenant is not None:
        df = df.where(F.col("org") == F.lit(tenant))
    return df


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All eight declared tables keyed by logical name."""
    return {name: read_source(spark, root, name) for name in schemas.SOURCES}


def tenant_union(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Stack one table of every tenant, tagging each row with its slug as ``org``.

    Duplicates stay (``UNION ALL``). Frames must share their columns; ``org`` comes
    first, then the columns of the first frame in order.
    """
    if not frames:
        raise ValueError("tenant_union needs at least one tenant")
    tagged = [df.withColumn("org", F.lit(slug).cast("string")) for slug, df in frames.items()]
    first = tagged[0]
    cols = ["org"] + [c for c in first.columns if c != "org"]
    out = first.select(*cols)
    for df in tagged[1:]:
        out = out.unionByName(df.select(*cols))
    return out


def tenant_dimension(tenants: DataFrame) -> DataFrame:
    """One row per configured tenant slug, with or without data, as written."""
    return tenants.select("org").distinct()


def tenant_source_check(tenants: DataFrame) -> DataFrame:
    """Tenants whose source location is also used by another tenant.

    Locations compare after trimming spaces and ignoring case. ``shared_by`` counts the
    tenants using the location, itself included. The configuration has one row per
    tenant, so the window runs over a table of tenant count.
    """
    location = F.lower(F.trim(F.col("source_schema")))
    w = Window.partitionBy("_location")
    return (
        tenants.select("org", "source_schema", location.alias("_location"))
        .withColumn("shared_by", F.count(F.lit(1)).over(w))
        .where(F.col("shared_by") > 1)
        .select("org", "source_schema", F.col("shared_by").cast("long").alias("shared_by"))
    )


def assert_distinct_sources(tenants: DataFrame) -> None:
    """Raise :class:`SharedSourceError` when any two tenants share a source location.

    Loading such a configuration would copy one tenant's data under two slugs.
    """
    shared = tenant_source_check(tenants).orderBy("org").collect()
    if shared:
        detail = ", ".join(f"{r.org} -> {r.source_schema!r}" for r in shared)
        raise SharedSourceError(f"tenants share a source location: {detail}")


# Columns that break ties between versions of one log row with equal dttm and
# synced_at, in order; the greater non-NULL value wins.
TIE_BREAK_COLUMNS = ("action", "user_id", "dashboard_id", "slice_id", "duration_ms", "referrer", "json")


def version_order(columns: list[str]) -> list:
    """Total order of the versions of one ``(org, id)``, latest first.

    The greatest ``dttm`` wins (NULL counts oldest), then the greatest ``synced_at``
    (the later delivery), then a visit over another action, then the greatest values of
    :data:`TIE_BREAK_COLUMNS`, so the pick never depends on row order.
    """
    order = [F.col("dttm").desc_nulls_last()]
    if "synced_at" in columns:
        order.append(F.col("synced_at").desc_nulls_last())
    if "action" in columns:
        order.append(is_visit("action").desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in TIE_BREAK_COLUMNS if c in columns]
    return order


def current_log(logs: DataFrame) -> DataFrame:
    """One row per ``(org, id)``: its latest version under :func:`version_order`.

    The window partitions on the full key, which has no hot values, so the shuffle
    spreads evenly however large one tenant is.
    """
    w = Window.partitionBy("org", "id").orderBy(*version_order(logs.columns))
    return logs.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")
