"""Documents drawn so that a tree of domains, languages and sources meets target weights.

Every level of the tree splits its parent's token budget by weight. A branch that has too
little text takes all it has, and its siblings share what it leaves by their weights; only
what the whole family can't take goes back to the branches above. A leaf then fills its budget with whole
passes over its documents and a prefix of one more pass. Each pass (epoch) has its own
seeded order, so a larger budget keeps what a smaller one chose.

The tree has one node per combination of the levels, and only its sums come to the driver.
The prefix of a leaf is found by sums over ranges of the seeded order and one running sum
within the last range, so no task needs all documents of a source.

Defined results: null levels are branches of their own. Documents without tokens are never
drawn. Rows with the same id share their place in the order, so they are taken or left
together. An empty table gives an empty result. The input's columns pass through; one named ``epoch`` is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the seeded order, as a power of two.
RANGE_BITS = 12
#: Leaves up to which their budgets are broadcast to the documents.
BROADCAST_LEAVES = 100_000

Path = tuple[str | None, ...]


def share_budget(budget: float, branches: Sequence[tuple[float, float]]) -> list[float]:
    """Splits a budget over (weight, capacity) by weight, no branch above its capacity."""
    given = [0.0] * len(branches)
    open_ = [k for k, (weight, _) in enumerate(branches) if weight > 0]
    while open_ and budget > 0:
        total = sum(branches[k][0] for k in open_)
        full = [k for k in open_ if budget * branches[k][0] / total >= branches[k][1]]
        if not full:
            for k in open_:
                given[k] = budget * branches[k][0] / total
            break
        for k in full:
            given[k] = branches[k][1]
        budget -= sum(branches[k][1] for k in full)
        open_ = [k for k in open_ if k not in full]
    return given


def leaf_budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], total: float, epochs: int) -> dict[Path, float]:
    """The token budget of each leaf; ``weights`` maps paths to weights among siblings (1 if absent)."""
    capacity: dict[Path, float] = {}
    children: dict[Path, set[Path]] = {}
    for leaf, tokens in supply.items():
        for depth in range(len(leaf) + 1):
            # A branch of weight 0 takes nothing, so its text isn't capacity of the branches above.
            if all(weights.get(leaf[:d], 1) > 0 for d in range(depth + 1, len(leaf) + 1)):
                capacity[leaf[:depth]] = capacity.get(leaf[:depth], 0) + tokens * epochs
            if depth:
                children.setdefault(leaf[: depth - 1], set()).add(leaf[:depth])
    budgets, nodes = {}, [((), min(total, capacity.get((), 0)))]
    while nodes:
        node, budget = nodes.pop()
        if node in supply:
            budgets[node] = budget
            continue
        below = sorted(children.get(node, ()), key=str)
        shares = share_budget(budget, [(weights.get(c, 1), capacity.get(c, 0)) for c in below])
        nodes += zip(below, shares, strict=True)
    return budgets


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[Path, float],
    share: float,
    epochs: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """The drawn documents with their ``epoch`` (from 1), about ``share`` of all tokens.

    ``levels`` names the tree's levels from the top, and ``tokens`` is a document's size
    (default: a quarter of its UTF-8 bytes). No document is drawn more than ``epochs`` times.
    """
    spark, names = docs.sparkSession, [f"_{name}" for name in levels]
    sizes = F.ceil(F.octet_length("text") / 4) if tokens is None else tokens
    own = {f"_{name}": level.cast("string") for name, level in levels.items()} | {"_tokens": F.coalesce(sizes, F.lit(0)).cast("long")}
    # The input's columns stay in a struct, so that none can clash with these.
    row = F.struct(*docs.drop("epoch").columns).alias("_row")
    placed = docs.select(row, F.col(doc_id).alias("_id"), *[c.alias(n) for n, c in own.items()]).where("_tokens > 0")
    narrow = placed.select("_id", *names, "_tokens").persist(StorageLevel.MEMORY_AND_DISK)

    supply = {tuple(r[n] for n in names): r["tokens"] for r in narrow.groupBy(*names).agg(F.sum("_tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(supply, weights, share * sum(supply.values()), epochs)
    kinds = ", ".join(f"{n} string" for n in names)
    rows = [(*leaf, int(b // supply[leaf]), int(b % supply[leaf])) for leaf, b in budgets.items()]
    leaves = spark.createDataFrame(rows, f"{kinds}, _full int, _rest long")

    def with_leaf(df: DataFrame, table: DataFrame) -> DataFrame:
        same = [df[n].eqNullSafe(table[n]) for n in names]
        table = F.broadcast(table) if len(rows) <= BROADCAST_LEAVES else table
        joined = df.join(table, same)
        for n in names:
            joined = joined.drop(table[n])
        return joined

    def order(key: str) -> Column:
        return F.xxhash64(F.col(key), F.col("_full"), F.lit(seed))

    ordered = with_leaf(narrow, leaves).withColumn("_order", order("_id"))
    ordered = ordered.withColumn("_range", F.shiftright("_order", 64 - RANGE_BITS))
    sums = ordered.groupBy(*names, "_rest", "_range").agg(F.sum("_tokens").alias("sum"))
    until = F.sum("sum").over(Window.partitionBy(*names).orderBy("_range"))
    cut = sums.withColumn("until", until).where("until > _rest").groupBy(*names).agg(F.min(F.struct("_range", (F.col("until") - F.col("sum")).alias("before"))).alias("cut"))
    cuts = spark.createDataFrame([(*r[:-1], r["cut"]["_range"], r["cut"]["before"]) for r in cut.collect()], f"{kinds}, _cut long, _before long")
    last = with_leaf(ordered, cuts).where("_range = _cut")
    running = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0))
    over = last.withColumn("_sum", running + F.col("_before")).where("_sum > _rest").groupBy(*names).agg(F.min("_order").alias("_end"))
    ends = {tuple(r[n] for n in names): r["_end"] for r in over.collect()}
    narrow.unpersist()

    leaves = spark.createDataFrame([(*r[:-1], ends.get(r[:-2])) for r in rows], f"{kinds}, _full int, _end long")
    drawn = with_leaf(placed, leaves)
    times = F.col("_full") + F.when(order("_id") < F.col("_end"), 1).otherwise(0)
    drawn = drawn.withColumn("_times", times).where("_times > 0")
    drawn = drawn.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return drawn.select("_row.*", "epoch")
