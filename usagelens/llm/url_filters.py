"""URL rules looked up in cascades of Bloom filters.

A rule is a host with a path prefix, like ``example.org/news/``. It fits its host and all
subdomains. Each URL yields the few keys that could be rules: one for each number of host
labels and path length among the rules. A cascade answers exactly whether a key is listed:
the first level holds the listed keys, the second the keys of the corpus that pass the
first by mistake, the third the listed keys that pass the second, and so on until a level
lets nothing wrong through. Because the corpus's complete set of keys was used to build it, every answer
over the corpus is exact, and URLs are judged in one scan without a join.

A level is sized so that about as many keys pass it by mistake as it holds. The filters then take a few
dozen bits for each listed key, and grow with the list but hardly with the corpus. They are part of the query plan as constants.

Defined results: a URL that is null or has no ``://`` has an empty host and path and fits no
rule. A URL that fits no rule is allowed. Repeated rows are judged each, an empty table gives
an empty result, and columns of the input that are named like an output column are replaced.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 5
#: Most keys that a level lets through by mistake, as a part of those that it should refuse.
MOST_WRONG = 0.01


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words."""

    number: int
    words: list[int]

    def may_hold(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hits = [
            F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
            for place in _places(key, self.number, len(self.words))
        ]
        return reduce(Column.__and__, hits)


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(64 * words)) for k in range(HASHES)]


def _level(keys: DataFrame, held: int, refused: int, number: int) -> Level:
    """A filter that holds all ``keys``, ``held`` in number, and is to refuse ``refused`` others."""
    wrong = min(held / max(refused, 1), MOST_WRONG)
    bits_per_key = HASHES / -math.log(1 - wrong ** (1 / HASHES))
    words = math.ceil(held * bits_per_key / 64)
    places = keys.select(F.explode(F.array(*_places(F.col("key"), number, words))).alias("place"))
    bits = places.groupBy(F.floor(F.col("place") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")
    )
    filled = {r["word"]: r["bits"] for r in bits.collect()}
    return Level(number, [filled.get(w, 0) for w in range(words)])


@dataclass(frozen=True)
class Cascade:
    """Exact membership in a list for every key of the corpus it was built over."""

    levels: list[Level]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """``listed`` and ``universe`` have distinct keys in a column ``key``."""
        inside, outside = listed, universe.join(listed, "key", "left_anti")
        held, refused = inside.count(), outside.count()
        levels: list[Level] = []
        while held:
            levels.append(_level(inside, held, refused, len(levels)))
            inside, outside = outside.where(levels[-1].may_hold(F.col("key"))), inside
            held, refused = inside.count(), held
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """A key is listed if the first level that refuses it is an even one, counted from one."""
        held = F.lit(len(self.levels) % 2 == 1)
        for k, level in reversed(list(enumerate(self.levels))):
            held = F.when(~level.may_hold(key), F.lit(k % 2 == 1)).otherwise(held)
        return held


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only) and the path; empty if there is no ``://``."""
    known = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(known, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(known, pattern, 2)


def _keys(rules: list[str]) -> list[Column]:
    """The keys of a URL that could be one of the rules; null where its path is too short."""
    shapes = sorted({(r.partition("/")[0].count(".") + 1, len(r) - r.index("/")) for r in rules})
    host, path = F.col("host"), F.col("path")
    return [
        F.when(F.length(path) >= length, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
        for labels, length in shapes
    ]


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Adds host, path, rule and verdict; ``rules`` maps a rule to ``allow`` or ``block``.

    The longest rule that fits wins. ``rule`` is null and the verdict ``allow`` where none fits.
    """
    host, path = host_and_path(F.col(url))
    split = pages.withColumns({"host": host, "path": path})
    keys = _keys(list(rules))
    universe = split.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL").distinct()
    universe = universe.persist(StorageLevel.MEMORY_AND_DISK)
    cascades = {}
    for verdict in sorted(set(rules.values())):
        listed = [(r,) for r, v in rules.items() if v == verdict]
        cascades[verdict] = Cascade.build(pages.sparkSession.createDataFrame(listed, "key string"), universe)
    universe.unpersist()
    found = [
        F.when(c.holds(key), F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(v).alias("verdict")))
        for v, c in cascades.items()
        for key in keys
    ]
    # The input's columns stay in a struct, so that none can clash with ``found``.
    judged = split.drop("rule", "verdict").select(F.struct("*").alias("page"), F.array_max(F.array(*found)).alias("found"))
    return judged.select("page.*", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
