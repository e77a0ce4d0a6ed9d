"""Token counts from a compiled finite-state tokenizer.

A byte-pair tokenizer with a piece vocabulary is compiled into a deterministic transducer.
Its state after a prefix holds what the rest of the text can still depend on: the open
suffix that a longer piece could cover, and for each position in it the piece that ends
there. Each transition carries the change in the number of pieces that encode the prefix,
so the sum along a text is its token count. States are compiled when a text first reaches
them and kept as dense tables for the life of the Python worker.

Texts are counted in parallel lanes, one per chunk. Every word start after a character that no piece
joins to a space is a synchronizing point: the state there doesn't depend on what came
before, so a chunk that starts there has one known entry state. Long stretches without such a
point are cut as well. A chunk of them maps each entry state to an exit state and a count. The map is
first worked out for the state that the few characters before the chunk lead to. A scan over the
chunks then composes the maps: where a chunk's exit isn't the entry that its successor was
worked out for, the successor's map is extended by that state, until all fit together.

Defined results: a null or empty text has 0 bytes and 0 tokens. Repeated rows each get
their own count. An empty table gives an empty result. Columns of the input other than the
id and the text don't matter and are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Characters per lane. Chunks end at the first synchronizing point after so many.
LANE_CHARS = 256
#: Characters of a chunk within a stretch without such points, and those before it that its first entry state comes from.
CUT_CHARS, WARM_CHARS = 2048, 64
#: Bytes of text counted at once, and bytes of transition tables kept between runs.
RUN_BYTES, TABLE_BYTES = 8_000_000, 320_000_000


class CountingTransducer:
    """Counts tokens of texts; ``scores`` maps each piece to its merge score (higher first)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {p[:k] for p in scores for k in range(1, len(p))}
        self.joined = {p[k : k + 2] for p in scores for k in range(len(p) - 1)}
        self.fits: dict[tuple[str | None, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Empties the compiled tables; they fill again on use."""
        self.codes = np.full(0x110000, -1, np.int32)
        self.chars: list[str] = []
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.next = np.full((1024, 128), -1, np.int32)
        self.gain = np.zeros((1024, 128), np.int8)
        self.start = self._state(("", ((None, 0),)))

    def merge(self, text: str) -> list[str]:
        """The pieces of ``text`` by repeated merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                (self.scores.get(parts[k] + parts[k + 1], -np.inf), -k) for k in range(len(parts) - 1)
            )
            if best[0] == -np.inf:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _follows(self, before: str | None, piece: str) -> bool:
        """Whether ``piece`` stays one token right after the token ``before``."""
        key = (before, piece)
        if key not in self.fits:
            parts = [piece] if before is None else [before, piece]
            self.fits[key] = self.merge("".join(parts)) == parts
        return self.fits[key]

    def _state(self, key: tuple) -> int:
        at = self.states.get(key)
        if at is None:
            at = self.states[key] = len(self.keys)
            self.keys.append(key)
            if at == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.gain = np.concatenate([self.gain, np.zeros_like(self.gain)])
        return at

    def _compile(self, state: int, code: int) -> None:
        """Adds the transition of ``state`` on a character.

        A state is the open suffix and, for each start in it (the end included), the token
        that ends there and the count there less the count at the end.
        """
        suffix, ends = self.keys[state]
        char = self.chars[code]
        text = suffix + char
        ends = [
            (None if before and k == len(suffix) and before[-1] + char not in self.joined else before, n)
            for k, (before, n) in enumerate(ends)
        ]
        for k, (before, n) in enumerate(ends):
            piece = text[k:]
            if before != "" and (len(piece) == 1 or piece in self.scores) and self._follows(before, piece):
                gain = n + (1 if piece in self.scores else len(piece.encode()))
                break
        kept = [(k, e) for k, e in enumerate(ends) if text[k:] in self.prefixes]
        first = kept[0][0] if kept else len(text)
        held = dict(kept)
        after = [(held[k][0], held[k][1] - gain) if k in held else ("", 0) for k in range(first, len(text))]
        self.next[state, code] = self._state((text[first:], (*after, (piece, 0))))
        self.gain[state, code] = gain

    def _encode(self, text: str) -> np.ndarray:
        """Column numbers of the characters; new characters get new columns."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[points]
        if codes.size and codes.min() < 0:
            for point in np.unique(points[codes < 0]):
                self.codes[point] = len(self.chars)
                self.chars.append(chr(point))
            if (more := len(self.chars) - self.next.shape[1]) > 0:
                more += 32
                self.next = np.pad(self.next, ((0, 0), (0, more)), constant_values=-1)
                self.gain = np.pad(self.gain, ((0, 0), (0, more)))
            codes = self.codes[points]
        return codes

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, with a space put before each text that isn't empty."""
        if self.next.nbytes + self.gain.nbytes > TABLE_BYTES:
            self.reset()
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        lengths = np.array([len(t) for t in marked], np.int64)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        codes = self._encode("".join(marked))
        if not codes.size:
            return np.zeros(len(texts), np.int64)
        starts, known = self._chunks(codes, bounds)
        totals = np.concatenate([[0], np.cumsum(self._composed(codes, starts, known))])
        return np.diff(totals[np.searchsorted(starts, bounds)])

    def _chunks(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of chunks, and whether the entry state there is known.

        They are text starts, about every LANE_CHARS a synchronizing point, and cuts between distant ones.
        """
        space = codes == self.codes[ord(SPACE)]
        apart = np.array([c != SPACE and c + SPACE not in self.joined for c in self.chars])
        sync = np.flatnonzero(space[1:] & apart[codes[:-1]]) + 1
        firsts = sync[np.flatnonzero(np.diff(sync // LANE_CHARS, prepend=-1))]
        starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], firsts)
        ends = np.append(starts[1:], codes.size)
        cuts = [np.arange(a + CUT_CHARS, b, CUT_CHARS) for a, b in zip(starts, ends, strict=True) if b - a > CUT_CHARS]
        every = np.union1d(starts, np.concatenate([[], *cuts]).astype(np.int64))
        return every, np.isin(every, starts)

    def _composed(self, codes: np.ndarray, starts: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Tokens of each chunk from the state in which its predecessor ends."""
        ends = np.append(starts[1:], codes.size)
        entries = np.full(len(starts), self.start, np.int64)
        cut = np.flatnonzero(~known)
        if len(cut):
            entries[cut] = self._run(codes, starts[cut] - WARM_CHARS, starts[cut], entries[cut])[1]
        counts, exits = self._run(codes, starts, ends, entries)
        while len(wrong := cut[entries[cut] != exits[cut - 1]]):
            entries[wrong] = exits[wrong - 1]
            counts[wrong], exits[wrong] = self._run(codes, starts[wrong], ends[wrong], entries[wrong])
        return counts

    def _run(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and exit state of each chunk, all chunks advancing one character a step, longest first."""
        order = np.argsort(starts - ends, kind="stable")
        at, left, state = starts[order], (ends - starts)[order], entries[order]
        total = np.zeros(len(at), np.int64)
        longer = np.searchsorted(-left, -np.arange(left[0] + 1), side="left")  # lanes longer than the step
        for step in range(left[0]):
            live = longer[step]
            before, code = state[:live], codes[at[:live] + step]
            after = self.next[before, code]
            if after.min() < 0:
                missing = np.flatnonzero(after < 0)
                pairs = np.unique(before[missing].astype(np.int64) << 32 | code[missing])
                for pair in pairs.tolist():
                    self._compile(pair >> 32, pair & 0xFFFFFFFF)
                after = self.next[before, code]
            total[:live] += self.gain[before, code]
            state[:live] = after
        back = np.argsort(order)
        return total[back], state[back]


@lru_cache(maxsize=1)
def transducer(model: bytes) -> CountingTransducer:
    """One transducer per Python worker, which keeps the states it has compiled."""
    pieces = SentencePieceProcessor(model_proto=model)
    plain = [
        i
        for i in range(pieces.vocab_size())
        if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))
    ]
    return CountingTransducer({pieces.id_to_piece(i): pieces.get_score(i) for i in plain})


def count_tokens(
    docs: DataFrame, model: str, limit: int = 4096, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The id, bytes and tokens of each whole text, and whether it has more than ``limit`` tokens.

    ``model`` is the path on the driver of a sentencepiece model of merged pairs with byte
    fallback. Its content goes to the workers as a broadcast of a vocabulary's size.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType(
        [
            T.StructField(doc_id, docs.schema[doc_id].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            sizes = pc.binary_length(texts).cast(pa.int64())
            runs = np.cumsum(sizes.to_numpy()) // RUN_BYTES
            cuts = [*np.flatnonzero(np.diff(runs, prepend=-1)).tolist(), len(batch)]
            count = transducer(content.value).count
            tokens = [count(texts[a:b].to_pylist()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            columns = [batch.column(0), sizes, pa.array(np.concatenate([*tokens, []]).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    counted = docs.select(doc_id, text).mapInArrow(run, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
