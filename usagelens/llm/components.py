"""Connected components of a table of links, and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import fresh_dir


#: Spark removes the shuffle files of a query as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _save(df: DataFrame, path: str) -> DataFrame:
    """Writes the rows and reads them back; the shuffle files behind them go at once, as nothing needs them any more."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, which cuts their lineage."""
    return _save(df, fresh_dir(df.sparkSession, name))


class Tables:
    """Intermediate tables of one run, in a folder of their own that goes when they are no longer needed."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.number = spark, fresh_dir(spark, name), 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """The rows as a table of this run."""
        self.number += 1
        return _save(df, f"{self.folder}/{self.number}-{name}")

    def delete(self) -> None:
        """Removes the folder; nothing that still reads from its tables may be used afterwards."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame, written: Callable[[DataFrame, str], DataFrame] = written) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``).

    Nodes of a component have the same root. In each round every node moves to its least
    neighbour, and links between moved nodes remain. Odd rounds compare ids, which collapses
    stars around their least node at once. Even rounds compare random numbers, which
    shortens chains by a constant factor, whatever the order of their ids.
    """
    links = written(links.select("a", "b").where("a != b").distinct(), "links")
    places, seed = None, 0
    while links.limit(1).count():
        seed += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def order(side: str, seed: int = seed) -> Column:
            drawn = F.lit(0) if seed % 2 else F.xxhash64(F.col(side), F.lit(seed))
            return F.struct(drawn.cast("long").alias("drawn"), F.col(side).alias("node"))

        least = F.least(F.min(order("b")), F.min(order("a")))
        moves = written(both.groupBy("a").agg(least["node"].alias("to")), "moves")
        if places is None:
            places = moves.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = moves.withColumnRenamed("a", "root")
            places = places.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
            places = written(places, "places")
        for side in ("a", "b"):
            moved = moves.select(F.col("a").alias(side), "to")
            links = links.join(moved, side).drop(side).withColumnRenamed("to", side)
        links = written(links.select("a", "b").where("a != b").distinct(), "links")
    return places if places is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
