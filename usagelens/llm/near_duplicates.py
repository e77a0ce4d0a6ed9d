"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

1. Each text becomes a set of word shingles, and each distinct set one signature. Texts with equal
   sets form a class and take part once.
2. Classes are posted under their coordinate-value pairs. Two sets that are to match in at
   least MATCHES of COORDINATES coordinates share one of their COORDINATES - MATCHES + 1
   rarest pairs, so only that prefix is posted; the long lists of common pairs are skipped.
3. Each list's members are first compared with one member, its pivot. Lists whose members
   then lie in one component are done, however long they are. In the others, members outside the pivot's
   component are compared with the members of other components, those of long lists in several tasks.
4. Pairs with enough matches are confirmed on the full sets before they count as links.

Every class also carries a bitmap with the parity of its shingles' hashes. Two bitmaps differ in at
most as many bits as the sets in elements, so the joins leave out pairs that differ in too many bits.
This loses no link. In large groups of texts that are almost alike enough, few pairs remain.

Two sets of the least likeness that links (0.8) have fewer than MATCHES matches once in
about 10^5 pairs, and more alike ones far less often; a component with several links isn't split by one. With
``thorough``, all pairs are posted and one match is enough. Then such a pair is missed once in about 10^14, at the
cost of more pairs to confirm.

Defined results: a text without words, empty or null has no shingles and is linked with
nothing. Repeated texts are one class. Rows with equal ids count as one document. An empty
table gives an empty result. Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.components import written, components
from usagelens.llm.shingles import SKETCH_LONGS, digest, minhash, parity_sketch, shingle_sets

COORDINATES, MATCHES = 20, 8
#: Further coordinates of 8 bits, and the least matches among all for a closer look.
MORE_COORDINATES, LIKELY_MATCHES = 44, 36
#: The same two bounds for a thorough search.
THOROUGH = (1, 1)
#: Members of a list compared with the others in one task.
LIST_PART = 1000
#: Pairs up to which their ids are broadcast to the documents.
BROADCAST_PAIRS = 2_000_000
#: What is kept of each distinct set.
TRAITS = ("n_shingles", "signature", "sketch")


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Number of shingles, digest of the set and signature of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, sketches = [], [], [], []
            for found in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(found))
                digests.append(digest(found))
                signatures.append(minhash(found, COORDINATES, MORE_COORDINATES) if len(found) else None)
                sketches.append(parity_sketch(found))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            columns += [pa.array(signatures, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "signature", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary, sketch array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle sets of the documents that ``wanted`` has as ``doc_id``, with its other column ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.tobytes() for found in shingle_sets(batch.column("text").to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("b"), pa.array(sets, pa.binary())], ["a", "b", "set"])

    if wanted.count() <= BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    return docs.join(wanted, "doc_id").select("doc_id", "text", "b").mapInArrow(run, "a long, b long, set binary")


def _postings(classes: DataFrame, matches: int) -> DataFrame:
    """``pair`` and ``node`` for the prefix of each class: its rarest coordinate-value pairs that others share."""
    value = lambda k: F.substring("signature", 4 * k + 1, 4)
    pairs = F.array(*[F.xxhash64(F.lit(k), value(k)) for k in range(COORDINATES)])
    posted = classes.select("node", F.explode(pairs).alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    kept = posted.join(shared, "pair").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    prefix = F.size("pairs") - (matches - 1)
    kept = kept.where(prefix > 0).select("node", F.explode(F.slice("pairs", F.lit(1), prefix)).alias("item"))
    return kept.select("item.pair", "node")


def _short_signature() -> Column:
    """The lowest byte of every coordinate, which is enough to compare two classes."""
    lowest = [F.substring("signature", 4 * k + 1, 1) for k in range(COORDINATES)]
    return F.concat(*lowest, F.substring("signature", 4 * COORDINATES + 1, MORE_COORDINATES))


def _alike(pairs: DataFrame, least: int, enough: tuple[int, int]) -> DataFrame:
    """Of pairs with sizes and signatures, those that can reach the likeness, with their matches.

    ``enough`` is the fewest matches among the posted coordinates and among all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8) for c in ("left", "right"))
            same = (left == right).reshape(-1, COORDINATES + MORE_COORDINATES)
            matches = same.sum(1)
            likely = (same[:, :COORDINATES].sum(1) >= enough[0]) & (matches >= enough[1])
            columns = [batch.column("a"), batch.column("b"), pa.array(matches, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "matches"]).filter(pa.array(likely))

    close = 100 * F.least("size_a", "size_b") >= least * F.greatest("size_a", "size_b")
    bits = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_LONGS)), F.lit(0))
    near = (100 + least) * bits <= (100 - least) * (F.col("size_a") + F.col("size_b"))
    return pairs.where(close & near).select("a", "b", "left", "right").mapInArrow(run, "a long, b long, matches long")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, least: int) -> DataFrame:
    """The pairs whose full sets have at least ``least`` percent of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("set"), batch.column("other"), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate([one, two]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= least * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = written(pairs.select("a", "b"), "pairs")
    left = _sets(docs, pairs.select(F.col("a").alias("doc_id"), "b"), words)
    right = _sets(docs, pairs.select(F.col("b").alias("doc_id"), "b").distinct(), words)
    joined = left.join(right.select("b", F.col("set").alias("other")), "b")
    return written(joined.select("a", "b", "set", "other").mapInArrow(run, "a long, b long"), "links")


def _side(nodes: DataFrame, name: str, signature: str, *more: str | Column) -> DataFrame:
    """Nodes with their traits, named as one side of a pair."""
    traits = {"node": name, "n_shingles": f"size_{name}", "signature": signature, "sketch": f"sketch_{name}"}
    return nodes.select(*[F.col(old).alias(new) for old, new in traits.items()], *more)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, thorough: bool = False
) -> DataFrame:
    """Component of every document under links of at least ``percent`` Jaccard likeness.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links lead to, the
    document's own included) and ``kept``, true for that least document.
    """
    enough = THOROUGH if thorough else (MATCHES, LIKELY_MATCHES)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = written(_fingerprints(docs, words), "fingerprints")
    filled = prints.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(
        F.min("doc_id").alias("node"), *[F.first(name).alias(name) for name in TRAITS]
    )
    classes = written(classes, "classes")
    traits = classes.select("node", "n_shingles", _short_signature().alias("signature"), "sketch")
    posts = written(_postings(classes, enough[0]), "postings")

    pivots = posts.groupBy("pair").agg(F.min("node").alias("b"))
    near = posts.join(pivots, "pair").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    near = near.join(_side(traits, "a", "left"), "a").join(_side(traits, "b", "right"), "b")
    best = F.max(F.struct("matches", "b")).alias("best")
    near = _alike(near, percent, enough).groupBy("a").agg(best).select("a", "best.b")
    links = _confirmed(near, docs, words, percent)

    roots = components(links).select("node", "root")
    placed = posts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_lists = placed.groupBy("pair").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.min(F.struct("node", "root"))["root"].alias("home"))
    open_lists = open_lists.where("least != most").select("pair", "home")
    placed = written(placed.join(open_lists, "pair"), "open")
    parts = placed.where("root != home").groupBy("pair").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts"))
    placed = placed.join(parts, "pair").join(traits, "node")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    outside = _side(placed.where("root != home"), "a", "left", "pair", F.col("root").alias("root_a"), part)
    at_home = (F.col("root") == F.col("home")).alias("at_home")
    others = _side(placed, "b", "right", "pair", F.col("root").alias("root_b"), at_home, every_part)
    rest = outside.join(others, ["pair", "part"]).where("root_a != root_b AND (at_home OR a < b)")
    rest = _alike(rest, percent, enough).select("a", "b").distinct()
    links = _confirmed(rest, docs, words, percent).unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))

    roots = components(links)
    groups = classes.join(roots, "node", "left").select("digest", "node", F.coalesce("root", "node").alias("root"))
    least = groups.groupBy("root").agg(F.min("node").alias("component_id"))
    groups = groups.join(least, "root").select("digest", "component_id")
    own = F.coalesce("component_id", "doc_id")
    return (
        prints.join(groups, "digest", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
