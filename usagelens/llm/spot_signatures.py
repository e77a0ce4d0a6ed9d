"""Document fingerprints from spot signatures.

Very common words stand close together in prose and rarely in menus, lists or adverts. Each
such anchor word marks a spot, and the chain of the next two content words there is a
signature. Tables, lists and other text without anchors would leave no trace, so every content word
with no anchor among the few words before it is a spot too. A document's fingerprint is the set of its
signatures and covers the whole text. Two fingerprints are compared by the
Jaccard likeness of the sets.

The search for near-duplicates finds every pair above a threshold without comparing all:

1. Documents with equal sets form a class, which takes part once.
2. All sets are put in one order, rare signatures first. Two sets that are alike enough share SHARED
   signatures within their first few, so only these are posted.
3. Sets whose lengths differ too much can't be alike enough, so a posting only meets those in its own
   and the neighbouring length classes.
4. Long lists are first dealt at random into small parts, a few times over, and the members of a part are
   compared with one of them. This joins most of a large group. Then members of a list that are still in different groups are compared,
   long lists in several tasks.
   Bitmaps of the sets leave out pairs that differ in too many signatures.
5. Pairs that share enough postings are confirmed on the full sets.

Defined results: every content word before the first anchor is a spot, so every text with two
content words has a signature. A text with fewer has itself as its only signature, null like empty. Equal
texts have equal fingerprints and are in one group, and so are all texts without words. In the search, rows with
equal ids count as one document, and rows without an id are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.components import Tables, components

#: Very common words of English, German, French and Spanish.
ANCHORS = (
    "a an the of and to in is was "
    "der die das und ein eine in ist "
    "le la les de et un une est "
    "el los las que y una es"
).split()
MARK = "\\x01"
#: Content words after an anchor beyond which each further one is a spot.
REACH = 8
#: Postings that two sets must share to be compared, or all of the shorter one's if it has fewer.
SHARED = 3
#: Counters of how common signatures are; signatures that share one count as equally common.
COUNTERS = 1 << 16
#: Members of a list from which on it is first compared in parts of at most about so many, and how often it is dealt.
LONG_LIST = 64
DEALS = 3
#: Members of a list compared in one task.
LIST_PART = 1000
#: 64-bit parts of a set's bitmap.
SKETCH_LONGS = 8
#: Sets to confirm up to which their numbers are broadcast, so that no other set is shuffled.
BROADCAST_NODES = 2_000_000


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers."""
    known = F.lower(F.coalesce(text, F.lit("")))
    word = rf"(?<!\S)(?:{'|'.join(anchors)})(?:\s+|\z)"
    marked = F.concat(F.lit("\x01"), F.regexp_replace(known, word, "\x01"))
    content = rf"[^\s{MARK}]++"
    # \G goes on from the last match, so a run of spots ends at the next anchor.
    far = rf"(\A{MARK}\s*+{content}|{MARK}(?:\s*+{content}){{{REACH}}}|\G{content})(\s*+)(?={content})"
    marked = F.regexp_replace(marked, far, "$1$2\x01")
    chains = F.regexp_extract_all(marked, F.lit(rf"{MARK}(?=\s*+({content}[\s{MARK}]++{content}))"), 1)
    chains = F.transform(chains, lambda c: F.regexp_replace(c, rf"[\s{MARK}]+", " "))
    # The one-element array holds the chains, so that they are only found once.
    chains = F.transform(F.array(chains), lambda c: F.when(F.size(c) > 0, c).otherwise(F.array(known)))[0]
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(c))))


def fingerprint(found: Column) -> Column:
    """The signatures as one string of eight hexadecimal digits each."""
    return F.concat_ws("", F.transform(found, lambda s: F.lpad(F.hex(s.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard likeness of two sets of signatures, 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def _commonness(classes: DataFrame) -> DataFrame:
    """One row with an array of how many sets have a signature of each counter."""
    posted = classes.select(F.explode("found").alias("signature"))
    counted = posted.groupBy(F.pmod("signature", F.lit(COUNTERS)).alias("counter")).count()
    counts = {r["counter"]: r["count"] for r in counted.collect()}
    text = ",".join(str(counts.get(k, 0)) for k in range(COUNTERS))
    return classes.sparkSession.range(1).select(F.split(F.lit(text), ",").cast("array<long>").alias("common"))


def _postings(classes: DataFrame, percent: int) -> DataFrame:
    """The first signatures of each set, with its size, length class and the postings it must share."""
    least = F.ceil(F.col("size") * percent / 100).cast("int")
    needed = F.least(F.lit(SHARED), least)
    ranked = F.transform("found", lambda s: F.struct(F.get("common", F.pmod(s, F.lit(COUNTERS))).alias("n"), s.alias("signature")))
    first = F.slice(F.sort_array(ranked), F.lit(1), F.col("size") - least + needed)
    # Lengths within the threshold differ by at most one class; the margin is for rounding.
    length = F.floor(F.log("size") / (math.log(100 / percent) + 1e-9)).cast("int")
    posts = classes.crossJoin(F.broadcast(_commonness(classes)))
    return posts.select("node", "size", length.alias("length"), needed.alias("needed"), F.explode(first["signature"]).alias("signature"))


def _sketch(found: Column) -> Column:
    """A bitmap of 64 * SKETCH_LONGS bits, each the parity of how many signatures fall on it.

    A signature that only one of two sets has turns one bit, so the bitmaps of two sets differ in at most as many bits as
    the sets in signatures.
    """
    bit = lambda s: F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63))
    own = lambda k: F.filter(found, lambda s: F.pmod(F.shiftright(s, 6), F.lit(SKETCH_LONGS)) == k)
    return F.array(*[F.aggregate(own(k), F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(bit(s))) for k in range(SKETCH_LONGS)])


def _met(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs of close enough lengths with the postings they share (``n``) and must share (``needed``)."""
    close = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return pairs.where(close).groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.least("needed_a", "needed_b")).alias("needed"))


def _confirmed(pairs: DataFrame, classes: DataFrame, percent: int, tables: Tables) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    pairs = tables.write(pairs.select("a", "b").distinct(), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    classes = classes.join(F.broadcast(nodes) if nodes.count() <= BROADCAST_NODES else nodes, "node", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("found").alias(f"found_{side}")), side)
    shared = F.size(F.array_intersect("found_a", "found_b"))
    union = F.size("found_a") + F.size("found_b") - shared
    return tables.write(pairs.where(100 * shared >= percent * union).select("a", "b"), "links")


def _side(posts: DataFrame, name: str, *more: str | Column) -> DataFrame:
    """Postings named as one side of a pair."""
    more = (*more, F.col("sketch").alias(f"sketch_{name}")) if "sketch" in posts.columns else more
    return posts.select("signature", F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("size", "needed")], *more)


def similar_groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", found: str = "found") -> DataFrame:
    """``doc_id`` and ``group_id`` of every document that has a near-duplicate.

    Documents are linked if their sets of signatures have at least ``percent`` percent (1 to 99) of their
    union in common. A group holds all that links lead to, and its id is the least of its documents'.
    ``docs`` is read more than once, so signatures that took long belong in a table first. Only the
    groups stay in the shared folder.
    """
    kept, tables = (Tables(docs.sparkSession, name) for name in ("groups", "similar"))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(found).alias("found")).where("doc_id IS NOT NULL")
    digest = F.struct(F.xxhash64("found").alias("one"), F.xxhash64(F.lit(1), "found").alias("two"))
    docs = docs.withColumn("digest", digest)
    classes = docs.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("found").alias("found"))
    classes = tables.write(classes.withColumn("size", F.size("found")), "classes")
    posts = _postings(classes, percent)
    lists = posts.groupBy("signature").agg(F.count("*").alias("members")).where("members > 1")
    posts = tables.write(posts.join(lists, "signature"), "postings")

    # The number of parts is a power of two, so sets that meet in one list also meet in others.
    parts = F.pow(2, F.ceil(F.log2(F.col("members") / LONG_LIST))).cast("long")
    long = posts.where(F.col("members") > LONG_LIST).withColumn("deal", F.explode(F.sequence(F.lit(1), F.lit(DEALS))))
    long = long.withColumn("part", F.pmod(F.xxhash64("node", "deal"), parts))
    first = F.min(F.struct("node", "size", "needed")).alias("first")
    firsts = long.groupBy("signature", "deal", "part").agg(first).select("signature", "deal", "part", "first.*")
    near = _side(long, "a", "deal", "part").join(_side(firsts, "b", "deal", "part"), ["signature", "deal", "part"]).where("a != b")
    links = _confirmed(_met(near, percent).where("n >= needed"), classes, percent, tables)

    placed = posts.join(components(links, tables.write), "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_lists = placed.groupBy("signature").agg(F.min("root").alias("home"), F.max("root").alias("most")).where("home != most")
    placed = tables.write(placed.join(open_lists.select("signature", "home"), "signature"), "open")
    placed = placed.join(classes.select("node", _sketch(F.col("found")).alias("sketch")), "node")
    parts = F.ceil(F.col("members") / LIST_PART).cast("int")
    reached = F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias("length")
    part = F.pmod(F.xxhash64("node"), parts).cast("int").alias("part")
    outside = _side(placed.where("root != home"), "a", F.col("root").alias("root_a"), part, reached)
    every_part = F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    others = _side(placed, "b", F.col("root").alias("root_b"), (F.col("root") == F.col("home")).alias("at_home"), "length", every_part)
    bits = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_LONGS)), F.lit(0))
    near = (100 + percent) * bits <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    rest = outside.join(others, ["signature", "length", "part"]).where("root_a != root_b AND (at_home OR a < b)").where(near)
    ordered = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    rest = _met(rest.withColumns(ordered), percent).where("n >= needed")
    links = links.unionByName(_confirmed(rest, classes, percent, tables))

    roots = components(links, tables.write)
    members = docs.select("doc_id", "digest").distinct().join(classes.select("digest", "node"), "digest")
    members = members.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.max("doc_id").alias("most")).where("group_id != most")
    groups = kept.write(members.join(groups, "root").groupBy("doc_id").agg(F.min("group_id").alias("group_id")), "groups")
    tables.delete()
    return groups
