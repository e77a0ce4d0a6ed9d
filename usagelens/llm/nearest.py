"""Exact top-k search by largest inner product, as a Voronoi join.

Vectors become points whose distance to a query falls as the inner product rises: each gets
one more coordinate that lifts all of them to the same length. Some drawn vectors serve as
pivots, and queries and data belong to the pivot that is nearest. Summaries of the groups (the
farthest query, and the data nearest to each pivot) bound how far the k-th neighbour of any
query of a group can be. Only vectors within that bound are replicated to a group, and each
group is solved in blocks of bounded size.

Defined results: vectors that are null, hold a null or non-finite component, or have another
length than ``dimensions`` take no part, and neither do rows without an id. Equal scores are ranked by the smaller id. Repeated
vectors under other ids count each. A query with fewer than k others gets all of them, and
an empty table an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fewest and most pivots, and the vectors from which on their number grows with the root of the vectors'.
PIVOTS, MOST_PIVOTS, FEW_VECTORS = 8, 256, 100_000
#: Most queries and vectors that are scored together in one task.
BLOCK_QUERIES, BLOCK_VECTORS = 2_000, 50_000
#: Queries whose scores are held at once.
TILE = 128
#: Widens the bounds against rounding of distances.
SLACK = 1e-6


def quantized(vectors: DataFrame, dimensions: int, scale: int = 256) -> DataFrame:
    """``id`` and ``vector``, the packed numbers floor(scale * x), of usable vectors."""
    usable = F.col("vector").isNotNull() & (F.size("vector") == dimensions) & F.col("id").isNotNull()
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.floor(batch.column(1).flatten().to_numpy().astype(np.float64) * scale)
            rows = numbers.astype(np.int64).reshape(-1, dimensions)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "vector"])

    return vectors.select("id", "vector").where(usable).where(finite).mapInArrow(run, "id long, vector binary")


def _matrix(packed, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int64).reshape(-1, dimensions)


def _distances(points: np.ndarray, pivots: np.ndarray, longest: float, lifted: bool) -> np.ndarray:
    """Distances of points to pivots with the added coordinate, which is 0 for queries."""
    height = lambda x: np.sqrt(np.maximum(longest - (x.astype(float) ** 2).sum(1), 0))
    up = height(points)[:, None] if lifted else 0.0
    flat = (points.astype(float) ** 2).sum(1)[:, None] + (pivots.astype(float) ** 2).sum(1) - 2.0 * points.astype(float) @ pivots.T.astype(float)
    return np.sqrt(np.maximum(flat, 0) + (up - height(pivots)) ** 2)


def _measured(points: DataFrame, pivots: np.ndarray, longest: float, lifted: bool) -> DataFrame:
    """Each point with its nearest pivot and its distances to all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = _distances(_matrix(batch.column("vector").to_pylist(), pivots.shape[1]), pivots, longest, lifted)
            columns = [batch.column("id"), batch.column("vector"), pa.array(far.argmin(1), pa.int32()), pa.array(list(far))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "home", "far"])

    return points.mapInArrow(run, "id long, vector binary, home int, far array<double>")


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int, dimensions: int) -> pd.DataFrame:
    """The k best of ``data`` for each query, without its own id."""
    out = []
    if len(queries) and len(data):
        data = data.sort_values("id")
        ids, rows = data["id"].to_numpy(), _matrix(data["vector"], dimensions)
        wide = int(np.abs(rows).max()) * int(np.abs(_matrix(queries["vector"], dimensions)).max()) * dimensions >= 1 << 53
        kind = np.int64 if wide else np.float64
        rows = rows.astype(kind).T
        for at in range(0, len(queries), TILE):
            part = queries.iloc[at : at + TILE]
            scores = _matrix(part["vector"], dimensions).astype(kind) @ rows
            for query, row in zip(part["id"].to_numpy(), scores, strict=True):
                enough = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min()
                near = np.flatnonzero(row >= enough)
                near = near[ids[near] != query]
                near = near[np.argsort(-row[near], kind="stable")][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": row[near].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(points: DataFrame, is_query: Column, k: int, dimensions: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, its own row left out.

    ``points`` comes from ``quantized``; ``is_query`` is a condition on ``id``.
    """
    result = "query_id long, vec_id long, score long"
    count = points.count()
    pivots = min(int(PIVOTS * max(1, count / FEW_VECTORS) ** 0.5), MOST_PIVOTS)
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    if not points.where(is_query).limit(1).count():
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _matrix([r["vector"] for r in drawn], dimensions)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                squares = (_matrix(batch.column(0).to_pylist(), dimensions).astype(float) ** 2).sum(1)
                yield pa.RecordBatch.from_pydict({"longest": [float(squares.max())]})

    longest = points.select("vector").mapInArrow(lengths, "longest double").agg(F.max("longest")).first()[0]
    data = _measured(points, pivots, longest, True)
    queries = _measured(points.where(is_query), pivots, longest, False)

    own = F.element_at("far", F.col("home") + 1)
    groups = {r["home"]: (r["reach"], r["n"]) for r in queries.groupBy("home").agg(F.max(own).alias("reach"), F.count("*").alias("n")).collect()}
    nth = F.row_number().over(Window.partitionBy("home").orderBy("own"))
    nearest = data.select("home", own.alias("own")).withColumn("nth", nth).where(F.col("nth") <= k + 1).collect()
    between = _distances(pivots, pivots, longest, True)
    limits = {}
    for home, (reach, _) in groups.items():
        bounds = sorted(reach + between[home, r["home"]] + r["own"] for r in nearest)
        limits[home] = (reach + bounds[k] if len(bounds) > k else float("inf")) * (1 + SLACK)

    def places(home: int, queries: int) -> Column:
        """The blocks of a group's queries that a vector goes to; null beyond the limit."""
        blocks = F.array(*[F.struct(F.lit(home).alias("home"), F.lit(b).alias("block")) for b in range(-(-queries // BLOCK_QUERIES))])
        return F.when(F.element_at("far", home + 1) <= limits[home], blocks)

    slices = -(-count // BLOCK_VECTORS)
    sent = F.flatten(F.array_compact(F.array(*[places(home, n) for home, (_, n) in groups.items()])))
    data = data.select("id", "vector", F.explode(sent).alias("to"), F.pmod(F.hash("id"), F.lit(slices)).alias("slice"))
    data = data.select("id", "vector", "to.home", "to.block", "slice")
    blocks = F.create_map(*[F.lit(x) for home, (_, n) in groups.items() for x in (home, (n - 1) // BLOCK_QUERIES + 1)])
    queries = queries.select("id", "vector", "home", F.pmod(F.xxhash64("id"), blocks[F.col("home")]).cast("int").alias("block"))
    queries = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    key = ["home", "block", "slice"]
    solved = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(lambda q, d: _best(q, d, k, dimensions), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return solved.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
