"""Scores how good texts are with a convolutional network over their bytes.

A text is read in chunks of CHUNK places, each with the few bytes that follow it, so that chunks overlap and no run of
bytes falls between two. Learned filters of WIDTH bytes meet every place of the whole text. A chunk keeps the
greatest answer of each filter, and those give the chunk's log-odds. Their mean over all chunks is the text's
log-odds, and so one probability.

Each byte of a filter is a table of answers by byte value, so that reading a text is looking up and adding. The network is small
and trained on the driver by backpropagation, on a bounded sample: a passage of at most PASSAGE characters from about
``per_label`` texts of each label.

Defined results: an empty or null text is one chunk of zero bytes and gets what the network makes of that. Equal texts have
equal scores. An empty table gives an empty result. Without labelled texts of both kinds, every score is the share of good ones among
them, or 0.5 if there are none. Other columns pass through; ``score`` and ``predicted`` of the input are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.samples import drawn_per_label

#: Places of a chunk, bytes of a filter, and filters.
CHUNK, WIDTH, FILTERS = 256, 6, 16
#: Characters of the passage that a training text gives.
PASSAGE = 2_000
#: Chunks in a training step, steps, and the first learning rate.
STEP_CHUNKS, STEPS, RATE = 128, 300, 0.02
#: Chunks whose answers are held at once.
CHUNKS_AT_ONCE = 256


@dataclass
class QualityModel:
    """Filters as answers by place and byte value, and how a chunk's greatest answers are combined."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def constant(cls, share: float) -> QualityModel:
        """A model that gives every text the same probability."""
        odds = np.log(share / (1 - share)) if 0 < share < 1 else 20.0 if share else -20.0
        return cls(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.full(1, odds, np.float32))

    @classmethod
    def train(cls, texts: list[bytes], good: list[bool], seed: int = 7) -> QualityModel:
        """Fits the labels of random chunks of the texts, as many good as bad ones."""
        random = np.random.default_rng(seed)
        wanted = np.array(good, bool)
        if wanted.all() or not wanted.any():
            return cls.constant(float(wanted.mean()) if len(wanted) else 0.5)
        reach = CHUNK + WIDTH - 1
        padded = [np.frombuffer(t.ljust(reach, b"\0"), np.uint8) for t in texts]
        model = cls.constant(0.5)
        model.filters += random.normal(0, 0.1, model.filters.shape)
        model.weights += random.normal(0, 0.3, model.weights.shape)
        parameters = (model.filters, model.weights, model.bias)
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        halves = np.flatnonzero(wanted), np.flatnonzero(~wanted)
        for n in range(1, STEPS + 1):
            drawn = np.concatenate([random.choice(h, STEP_CHUNKS // 2) for h in halves])
            starts = [random.integers(len(padded[k]) - reach + 1) for k in drawn]
            read = np.stack([padded[k][s : s + reach] for k, s in zip(drawn, starts, strict=True)])
            answers = sum(model.filters[j][read[:, j : j + CHUNK]] for j in range(WIDTH))
            at = answers.argmax(1)
            best = np.take_along_axis(answers, at[:, None], 1)[:, 0]
            errors = (1 / (1 + np.exp(-(np.maximum(best, 0) @ model.weights + model.bias))) - wanted[drawn]) / STEP_CHUNKS
            back = errors[:, None] * model.weights * (best > 0)
            slopes = [np.zeros_like(model.filters), np.maximum(best, 0).T @ errors, errors.sum(keepdims=True)]
            for j in range(WIDTH):
                np.add.at(slopes[0][j], (np.take_along_axis(read, at + j, 1), np.arange(FILTERS)), back)
            for p, g, m, s in zip(parameters, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= RATE * (1 - n / (STEPS + 1)) / (1 - 0.9**n) * m / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
        return model

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probability of being good."""
        sizes = np.array([max(len(t), 1) for t in texts], np.int64)
        chunks = -(-sizes // CHUNK)
        gap = bytes(WIDTH)
        data = np.frombuffer(b"".join(x for t in texts for x in (t or b"\0", gap)), np.uint8)
        ends = np.cumsum(sizes + WIDTH)
        owner = np.repeat(np.arange(len(texts)), chunks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        starts = (ends - sizes - WIDTH)[owner] + nth * CHUNK
        stops = np.minimum(starts + CHUNK, (ends - WIDTH)[owner])
        parts = [slice(k, k + CHUNKS_AT_ONCE) for k in range(0, len(starts), CHUNKS_AT_ONCE)]
        odds = np.concatenate([self._odds(data, starts[p], stops[p]) for p in parts])
        return 1 / (1 + np.exp(-np.bincount(owner, odds, len(texts)) / chunks))

    def _odds(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Log-odds of neighbouring chunks, which have the places from a start up to a stop."""
        places = stops[-1] - starts[0]
        read = data[starts[0] : stops[-1] + WIDTH - 1].astype(np.intp)
        answers, more = self.filters[0].take(read[:places], 0), np.empty((places, FILTERS), np.float32)
        for j in range(1, WIDTH):
            answers += self.filters[j].take(read[j : j + places], 0, out=more, mode="clip")
        edges = np.stack([starts, stops], axis=1).ravel()[:-1] - starts[0]
        best = np.maximum.reduceat(answers, edges, axis=0)[::2]
        return np.maximum(best, 0) @ self.weights + self.bias


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", per_label: int = 1_500) -> QualityModel:
    """A model of the texts whose ``label`` is 1, against those with 0; other labels are left out.

    Only the drawn labels, a bounded number, meet the texts.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).alias("_good"))
    drawn = drawn_per_label(known, "_good", "_id", per_label)
    start = F.pmod(F.xxhash64(doc_id), F.greatest(F.length(text) - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    rows = docs.join(F.broadcast(drawn), F.col(doc_id) == F.col("_id")).where(F.length(text) > 0)
    sample = rows.select("_id", "_good", F.substring(text, start, F.lit(PASSAGE)).alias("part")).collect()
    sample.sort()
    return QualityModel.train([r["part"].encode() for r in sample], [r["_good"] == 1 for r in sample])


def rate(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Adds ``score``, the probability that the text is good, and ``predicted``, 1 from 0.5 on; the text itself is left out."""
    rest = docs.withColumn("_text", F.col(text)).drop(text, "score", "predicted")
    kept = rest.drop("_text").schema
    schema = T.StructType([*kept, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in pc.fill_null(batch.column("_text"), "").to_pylist()]
            scores = model.score(texts) if texts else np.zeros(0)
            columns = {f.name: batch.column(f.name) for f in kept}
            yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return rest.mapInArrow(run, schema)
