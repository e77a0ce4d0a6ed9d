"""Draws documents that resemble a target collection, by importance of their hashed word runs.

Features are all runs of one to three words, hashed to BUCKETS buckets by the CRC-32 of their text. A bucket's
gain is the logarithm of how much more frequent it is in the target than in the documents. A document's weight is the sum of its
features' gains, and random noise on top of it turns the best scores into a draw without replacement.

The distinct words of a block of texts form an Aho-Corasick dictionary. Each is bounded by spaces and carries its CRC
and length. One scan over the block emits these payloads in the order of the words. The CRC of a run
follows from those of its words and their lengths alone, so no run is ever built as text. A
dictionary lives as long as its block, which bounds a worker's memory whatever the corpus' vocabulary.

Counts are arrays of BUCKETS numbers. Ranks are given within ranges of scores, whose sizes are counted first, so no task
sees all documents.

Defined results: a null or empty text has no features and weight 0. Repeated rows count each. Equal scores are ranked by
the smaller id. An empty table gives an empty result, and an empty target gives every bucket a
gain from the documents alone. Other columns pass through; those named like an output column are replaced.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.components import written

BUCKETS = 10_000
#: Bytes of text scanned with one dictionary; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000
#: What each byte becomes: letters A-Z in lower case, and signs and white space a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Stands between two texts as a word of its own.
BREAK = "\n"
#: Lengths whose effect on a CRC is kept as a table.
STEPS = 64


def _moved(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """CRCs put through a linear map, given as a table for each of their bytes."""
    return tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24]


def _tables(images: np.ndarray) -> np.ndarray:
    """The tables of a linear map, from the images of the 32 single bits."""
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return np.stack([np.bitwise_xor.reduce(np.where(bits, images[k : k + 8], 0), axis=1) for k in range(0, 32, 8)])


class Shifts:
    """What appending bytes does to the CRC of the text before them."""

    def __init__(self) -> None:
        bits = np.left_shift(1, np.arange(32), dtype=np.int64)
        one = _tables(np.array([zlib.crc32(b"\0", int(b) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for b in bits]))
        images, short = bits, []
        for _ in range(STEPS):
            short.append(_tables(images))
            images = _moved(one, images)
        self.short = np.stack(short).transpose(1, 0, 2).reshape(4, -1)
        self.long = [_tables(images)]

    def __call__(self, crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The part of a joined text's CRC that comes from its first piece, ``sizes`` bytes before the end."""
        at = sizes % STEPS * 256
        out = self.short[0][at + (crcs & 255)]
        for k in (1, 2, 3):
            out ^= self.short[k][at + (crcs >> 8 * k & 255)]
        rest, level = sizes // STEPS, 0
        while rest.any():
            if level == len(self.long):
                bits = np.left_shift(1, np.arange(32), dtype=np.int64)
                self.long.append(_tables(_moved(self.long[-1], _moved(self.long[-1], bits))))
            odd = np.flatnonzero(rest & 1)
            out[odd] = _moved(self.long[level], out[odd])
            rest, level = rest >> 1, level + 1
        return out


@dataclass
class Features:
    """Buckets of all features of some texts, each with its text's number; and how many words each text has."""

    buckets: np.ndarray
    owners: np.ndarray
    words: np.ndarray


def _scan(texts: list[bytes], shifts: Shifts) -> Features:
    joined = f" {BREAK} ".join(["", *map(bytes.decode, texts), ""])
    names = set(joined.split(" ")) - {"", BREAK}
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    dictionary.add_word(f" {BREAK} ", 0)
    for number, name in enumerate(names, 1):
        dictionary.add_word(f" {name} ", number)
    dictionary.make_automaton()
    raw = [b"", *map(str.encode, names)]
    alone = np.array([zlib.crc32(r) for r in raw], np.int64)
    after = np.array([zlib.crc32(b" " + r) for r in raw], np.int64)
    sizes = np.array([len(r) + 1 for r in raw], np.int64)

    met = np.fromiter(map(itemgetter(1), dictionary.iter(joined)), np.int64)
    owner = np.cumsum(met == 0) - 1
    runs, last = alone[met], met != 0
    found, owners = [runs[last]], [owner[last]]
    for n in (1, 2):
        runs = shifts(runs[:-1], sizes[met[n:]]) ^ after[met[n:]]
        last = last[:-1] & (met[n:] != 0)
        found.append(runs[last])
        owners.append(owner[n:][last])
    words = np.bincount(owners[0], minlength=len(texts))
    return Features(np.concatenate(found) % BUCKETS, np.concatenate(owners), words)


def features(texts: list[str | None]) -> Iterator[Features]:
    """Features of the texts in blocks, in their order."""
    shifts, held, size = Shifts(), [], 0
    for text in texts:
        raw = (text or "").encode().translate(PLAIN)
        if held and size + len(raw) > BLOCK_BYTES:
            yield _scan(held, shifts)
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield _scan(held, shifts)


def count_features(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts each bucket has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in features(batch.column(0).to_pylist()):
                counts += np.bincount(found.buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more likely each bucket is in the target, smoothed by one count each."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_features`` and ``weight``; the text itself is left out."""
    names = ("n_words", "n_features", "weight")
    rest = docs.withColumn("_text", F.col(text)).drop(text, *names)
    kept = rest.drop("_text").schema
    schema = T.StructType([*kept, *[T.StructField(n, T.LongType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {f.name: batch.column(f.name) for f in kept}
            words, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
            for found in features(batch.column("_text").to_pylist()):
                words.append(found.words)
                weights.append(np.bincount(found.owners, gains[found.buckets], len(found.words)))
            n = np.concatenate(words)
            numbers = (n, n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0), np.concatenate(weights))
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v.astype(np.int64)) for k, v in zip(names, numbers, strict=True)})

    return rest.mapInArrow(run, schema)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Adds ``n_features``, ``weight``, ``score`` and ``rank`` to every document; the text itself is left out.

    Of the documents with at least ``least_words`` words, ``percent`` percent are drawn and have a rank from 1.
    """
    gains = bucket_gains(count_features(docs, text), count_features(target, text))
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))
    # Dealing rows into ranges reads them twice, so the texts are weighed into a table first.
    scored = written(weigh(docs.drop("score", "rank"), gains, text), "weights").withColumn("score", F.col("weight") + noise)
    order = [(F.col("n_words") >= least_words).desc(), F.col("score").desc(), F.col(doc_id).asc()]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = written(scored.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "scores")

    sizes = {r["_range"]: r["n"] for r in scored.where(F.col("n_words") >= least_words).groupBy("_range").agg(F.count("*").alias("n")).collect()}
    before = {k: sum(n for j, n in sizes.items() if j < k) for k in sizes}
    last = sum(sizes.values()) * percent // 100
    starts = docs.sparkSession.createDataFrame([(k, n) for k, n in before.items() if n < last], "_range int, _before long")
    nth = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    open_ranges = scored.join(F.broadcast(starts), "_range").withColumn("rank", nth)
    ranked = open_ranges.withColumn("rank", F.when((F.col("n_words") >= least_words) & (F.col("rank") <= last), F.col("rank")))
    others = scored.join(F.broadcast(starts), "_range", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("_before", "_range", "n_words").unionByName(others.drop("_range", "n_words"))
