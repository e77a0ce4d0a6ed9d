"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards and labels every byte; a document's
probabilities are the mean of its bytes' probabilities. Texts are read in segments of
SEGMENT bytes that run side by side, so that long and short documents cost the same per
byte. The network is small and trained on the driver by backpropagation through time, on a
bounded sample: windows of about ``per_language`` documents of each language, drawn by a
hash of the id.

Defined results: a text that is null or has no letter gets UNKNOWN with score 0. Repeated
rows are labelled each, equal texts equally. An empty table gives an empty result, and without
a labelled document every text gets UNKNOWN. Columns of the input that are named like
an output column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.samples import drawn_per_label

UNKNOWN = "und"
SEGMENT, LANES = 128, 8192
#: Size of the hidden state of each direction.
HIDDEN = 8
#: Bytes of a training window, windows in a step, steps, and the first learning rate.
WINDOW, STEP_WINDOWS, STEPS, RATE = 48, 192, 160, 0.03


@dataclass
class Direction:
    """A gated recurrent unit that reads one way, with its share of the labels' scores.

    ``inputs`` has the gates' input for each byte value and ``state`` the weights of the hidden state;
    the rows are the update gate, the reset gate and the candidate.
    """

    inputs: np.ndarray
    state: np.ndarray
    labels: np.ndarray

    @classmethod
    def start(cls, labels: int, random: np.random.Generator) -> Direction:
        shapes = ((3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN), (labels, HIDDEN))
        return cls(*(random.normal(0, 0.3, s).astype(np.float32) for s in shapes))

    def step(self, byte: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
        """The gates, the state's part of the candidate, and the next hidden state."""
        fed, kept = self.inputs.take(byte, axis=1), self.state @ hidden
        gates = fed[: 2 * HIDDEN] + kept[: 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset, recalled = gates[:HIDDEN], gates[HIDDEN:], kept[2 * HIDDEN :]
        candidate = reset * recalled
        candidate += fed[2 * HIDDEN :]
        np.tanh(candidate, out=candidate)
        return update, reset, recalled, candidate, candidate + update * (hidden - candidate)

    def back(self, read: np.ndarray, order: range, steps: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of the inputs, state and labels, walking back through time.

        ``steps`` has the hidden state before each step and what the step returned.
        """
        inputs, state, labels = (np.zeros_like(w) for w in (self.inputs, self.state, self.labels))
        flow = np.zeros_like(steps[0][0])
        for t, (hidden, update, reset, recalled, candidate, after) in zip(reversed(order), reversed(steps), strict=True):
            labels += errors[t] @ after.T
            flow = flow + self.labels.T @ errors[t]
            wanted = flow * (1 - update) * (1 - candidate**2)
            gates = [flow * (hidden - candidate) * update * (1 - update), wanted * recalled * reset * (1 - reset)]
            fed = np.concatenate([*gates, wanted])
            kept = np.concatenate([*gates, wanted * reset])
            state += kept @ hidden.T
            hot = np.zeros((read.shape[1], 256), np.float32)
            hot[np.arange(len(hot)), read[t]] = 1
            inputs += fed @ hot
            flow = flow * update + self.state.T @ kept
        return [inputs, state, labels]


@dataclass
class LanguageModel:
    """A trained network and the languages that it tells apart."""

    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    @classmethod
    def train(cls, texts: list[bytes], languages: list[str], seed: int = 7) -> LanguageModel:
        """Fits the labels of every byte of random windows of the texts."""
        random = np.random.default_rng(seed)
        names = sorted(set(languages))
        model = cls(names, Direction.start(len(names), random), Direction.start(len(names), random), None)
        model.bias = np.zeros((len(names), 1), np.float32)
        wanted = np.array([names.index(x) for x in languages])
        padded = [np.frombuffer(t * (WINDOW // max(len(t), 1) + 1), np.uint8) for t in texts]
        ways = (model.forward, model.backward)
        weights = [w for d in ways for w in (d.inputs, d.state, d.labels)] + [model.bias]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for n in range(1, STEPS + 1):
            drawn = random.integers(len(texts), size=STEP_WINDOWS)
            starts = [random.integers(len(padded[k]) - WINDOW + 1) for k in drawn]
            read = np.stack([padded[k][s : s + WINDOW] for k, s in zip(drawn, starts, strict=True)], axis=1)
            orders = (range(WINDOW), range(WINDOW - 1, -1, -1))
            scores = np.repeat(model.bias[None], WINDOW, 0) + np.zeros((1, 1, STEP_WINDOWS), np.float32)
            taken = []
            for way, order in zip(ways, orders, strict=True):
                hidden, steps = np.zeros((HIDDEN, STEP_WINDOWS), np.float32), []
                for t in order:
                    steps.append((hidden, *way.step(read[t], hidden)))
                    hidden = steps[-1][-1]
                    scores[t] += way.labels @ hidden
                taken.append(steps)
            errors = _softmax(scores, 1)
            errors[:, wanted[drawn], np.arange(STEP_WINDOWS)] -= 1
            errors /= WINDOW * STEP_WINDOWS
            slopes = [g for way, order, steps in zip(ways, orders, taken, strict=True) for g in way.back(read, order, steps, errors)]
            slopes.append(errors.sum((0, 2))[:, None])
            for w, g, m, s in zip(weights, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                step = RATE * (1 - n / (STEPS + 1)) / (1 - 0.9**n)
                w -= step * m / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
        return model

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean label probabilities of the texts that lie in ``data`` between offsets."""
        sizes = np.diff(offsets)
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = offsets[owner] + nth * SEGMENT
        lengths = np.minimum(offsets[owner + 1] - starts, SEGMENT)
        order = np.argsort(-lengths, kind="stable")
        total = np.zeros((len(self.languages), len(sizes)))
        for k in range(0, len(order), LANES):
            lanes = order[k : k + LANES]
            summed = self._label(data, starts[lanes], lengths[lanes])
            for label in range(len(total)):
                total[label] += np.bincount(owner[lanes], summed[label], len(sizes))
        return (total / np.maximum(sizes, 1)).T

    def _label(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label probabilities summed over each segment's bytes; the longest segments first."""
        live = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
        hidden = np.zeros((HIDDEN, len(starts)), np.float32)
        scores = []
        for t, n in enumerate(live):
            hidden = self.forward.step(data[starts[:n] + t], hidden[:, :n])[-1]
            scores.append(self.forward.labels @ hidden + self.bias)
        hidden = np.zeros((HIDDEN, len(starts)), np.float32)
        summed = np.zeros((len(self.languages), len(starts)), np.float32)
        for t, n in reversed(list(enumerate(live))):
            hidden[:, :n] = self.backward.step(data[starts[:n] + t], hidden[:, :n])[-1]
            summed[:, :n] += _softmax(scores[t] + self.backward.labels @ hidden[:, :n], 0)
        return summed


def _softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis, keepdims=True))
    scores /= scores.sum(axis, keepdims=True)
    return scores


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 400) -> LanguageModel | None:
    """A model of the languages in ``labelled``; None if no row has a language and a text.

    About ``per_language`` documents of each language are used, and 512 characters of each.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    drawn = drawn_per_label(known.select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.col(text).alias("text")), "lang", "key", per_language)
    at = F.pmod(F.xxhash64("key"), F.greatest(F.length("text") - 512, F.lit(1))).cast("int") + 1
    sample = drawn.select("lang", F.xxhash64("key").alias("drawn"), F.substring("text", at, F.lit(512)).alias("part")).collect()
    sample = sorted(r for r in sample if r["part"])
    return LanguageModel.train([r["part"].encode() for r in sample], [r["lang"] for r in sample]) if sample else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of that language, from whole texts."""
    names = ("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    rest = docs.drop(*names)
    schema = T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).fill_null("")
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
            joined = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
            found = model.probabilities(joined, offsets)
            best = found.argmax(1)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["lang_pred"] = pa.array([model.languages[k] if x else UNKNOWN for k, x in zip(best, known, strict=True)])
            columns["score"] = pa.array(np.where(known, np.minimum(found.max(1), 1.0), 0.0))
            yield pa.RecordBatch.from_pydict(columns)

    return rest.mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by their id, that is kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
