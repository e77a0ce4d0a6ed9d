"""Reading a tenant table straight from its BI server's relational database.

Spark's JDBC source splits a numeric column's range into ``n`` strides and reads them
in parallel, one query per stride. The first stride is open below and the last open
above, so rows outside ``bounds`` and NULL keys are still read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelens.sources.tables import conform


def jdbc_source_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    bounds: tuple[int, int],
    n: int,
    schema: T.StructType | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``n`` parallel ranges of ``partition_column``.

    Timestamps are read without a time zone. With ``schema`` the result is conformed to
    the declared columns and types (missing ones fail).
    """
    lower, upper = bounds
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(n))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema is not None:
        lowered = {c.lower(): c for c in df.columns}
        df = df.select(*[df[lowered[f.name.lower()]].alias(f.name) for f in schema.fields if f.name.lower() in lowered])
        df = conform(df, schema, table)
    return df
