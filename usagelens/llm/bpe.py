"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into words as the tokenizer file says, and the words that a task
hasn't met yet are encoded together. An index maps each mergeable pair to all its positions
in them. The ranks that occur are applied in ascending order: each position of the pair is
merged at once, and the places join the lists of the new neighbouring pairs. A word's ids are
kept in a bounded memory until the task ends, so a word costs its merges once per task and not once per use.

Defined results: a null or empty text has no tokens and decodes to an empty text. A special
token's string inside a text becomes that token. Repeated rows are encoded each. An empty
table gives an empty result. Other columns of the input pass through; a column named like an output
column is replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How byte-level BPE splits words: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts that can't be cut at single spaces: runs of white space, and the mark for cuts.
UNUSUAL = r"[\s\p{Z}\x{0B}\x{85}\x{1C}-\x{1F}]{2}|\x{00}"
#: Parts whose ids a task remembers; beyond that it starts anew. Tokens in one output block.
REMEMBERED_PARTS, BLOCK_TOKENS = 200_000, 1_000_000
#: Texts encoded together; they bound what a worker holds besides its memory of parts.
TEXTS_AT_ONCE = 1_000
BETWEEN, GONE = -1, -2


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer file."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        names = byte_names()
        value = {name: b for b, name in enumerate(names)}
        self.size = len(vocab)
        self.byte_ids = np.array([vocab[n] for n in names], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        keys = np.array([a * self.size + b for a, b, _ in self.merges], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.unusual = "|".join([UNUSUAL, *map(regex.escape, self.special)])
        self.bytes_of = {i: bytes(value[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.forget()

    def forget(self) -> None:
        """Empties the memory of encoded parts: their numbers, first ids and ids."""
        self.known: dict[str, int] = {}
        self.firsts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, -1 for pairs that don't merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has."""
        raw = np.frombuffer(("\0" + "\0".join(words) + "\0").encode(), np.uint8)
        symbols = self.byte_ids[raw]
        symbols[np.cumsum([0, *(len(w.encode()) + 1 for w in words)])] = BETWEEN
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def post(places: np.ndarray, ranks: np.ndarray) -> None:
            """Adds places to the lists of their pairs."""
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0) :]
            if not order.size:
                return
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist(), cuts[:-1], cuts[1:], strict=True):
                if rank not in index:
                    index[rank] = []
                    heappush(active, rank)
                index[rank].append(places[a:b])

        post(np.arange(len(symbols) - 1), self._ranks(symbols[:-1], symbols[1:]))
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            lists = index.pop(rank)
            i = lists[0] if len(lists) == 1 else np.concatenate(lists)
            i = i[symbols[i] == left]
            i = i[symbols[after[i]] == right]
            if left == right:
                i = _apart(np.unique(i), after)
            if not i.size:
                continue
            j = after[i]
            symbols[i], symbols[j] = merged, GONE
            after[i] = k = after[j]
            before[k] = i
            h = before[i]
            new = np.full(len(i), merged)
            post(np.concatenate([h, i]), self._ranks(np.concatenate([symbols[h], new]), np.concatenate([new, symbols[k]])))
        symbols = symbols[symbols != GONE]
        return symbols[symbols >= 0].astype(np.int32), np.diff(np.flatnonzero(symbols == BETWEEN)) - 1

    def _learn(self, parts: list[str]) -> None:
        """Encodes parts that aren't known yet and remembers their ids."""
        words = [[p] if p in self.special else WORD.findall(p) for p in parts]
        number = {w: n for n, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
        ids, sizes = self._merge(["" if w in self.special else w for w in number])
        firsts = np.cumsum(sizes) - sizes
        for token in self.special.keys() & number.keys():
            ids, firsts[number[token]], sizes[number[token]] = np.append(ids, np.int32(self.special[token])), len(ids), 1
        used = np.array([number[w] for ws in words for w in ws], np.int64)
        ends = np.cumsum([0, *map(len, words)])
        lengths = np.concatenate([[0], np.cumsum(sizes[used])])[ends]
        self.known |= {p: len(self.known) + n for n, p in enumerate(parts)}
        self.firsts = np.concatenate([self.firsts, len(self.ids) + lengths[1:]])
        self.ids = np.concatenate([self.ids, ids[_ranges(firsts[used], sizes[used])]])

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Token ids of each text, in blocks of texts in their order.

        A single space starts a word, so texts are cut at spaces, and WORD splits only the
        parts that are new. Texts with runs of white space or special tokens are split whole.
        """
        unusual = pc.match_substring_regex(texts, self.unusual).to_numpy(zero_copy_only=False)
        marked = pc.replace_substring(pc.if_else(pa.array(unusual), "", texts), " ", "\0 ")
        lists = pc.split_pattern(marked, "\0")
        if unusual.any():
            split = pa.array([self._split(t) for t in texts.filter(pa.array(unusual)).to_pylist()], lists.type)
            places = np.where(unusual, len(texts) + np.cumsum(unusual) - 1, np.arange(len(texts)))
            lists = pa.concat_arrays([lists, split]).take(pa.array(places))
        flat = lists.flatten().dictionary_encode()
        parts = flat.dictionary.to_pylist()
        new = [p for p in parts if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED_PARTS:
            self.forget()
            new = parts
        if new:
            self._learn(new)
        used = np.array([self.known[p] for p in parts], np.int64)[flat.indices.to_numpy()]
        firsts, sizes = self.firsts[used], self.firsts[used + 1] - self.firsts[used]
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        tokens = np.concatenate([[0], np.cumsum(sizes)])[ends]
        cuts = np.flatnonzero(np.diff(tokens[:-1] // BLOCK_TOKENS, prepend=-1)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(texts)], strict=True):
            part = slice(ends[a], ends[b])
            ids = self.ids[_ranges(firsts[part], sizes[part])]
            yield pa.ListArray.from_arrays(pa.array(tokens[a : b + 1] - tokens[a], pa.int32()), pa.array(ids))

    def _split(self, text: str) -> list[str]:
        """Words and special tokens of a text."""
        sections = self.parts.split(text) if self.parts else [text]
        return [w for s in sections for w in ([s] if s in self.special else WORD.findall(s))]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of the places of a pair of equal symbols, those that merge from the left without overlap."""
    kept, taken = [], -1
    for i, j in zip(places.tolist(), after[places].tolist(), strict=True):
        if i != taken:
            kept.append(i)
            taken = j
    return np.array(kept, np.int64)


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each first on, as many as its size, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + sizes, sizes)


@lru_cache(maxsize=1)
def codec(file: bytes) -> BytePairCodec:
    """One codec per Python worker."""
    return BytePairCodec(file)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != name}
    return pa.RecordBatch.from_pydict(columns | {name: values})


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name != name] + [T.StructField(name, kind)])


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of each whole text. ``tokenizer`` is the file's path on the driver.

    The file's content goes to the workers as a broadcast; its size is that of a vocabulary.
    """
    file = docs.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                for block in codec(file.value).encode(batch.column(text).slice(at, TEXTS_AT_ONCE).fill_null("")):
                    yield _with_column(batch.slice(done, len(block)), ids, block)
                    done += len(block)
        codec(file.value).forget()
        # Workers live on for later tasks, so what Arrow holds in reserve goes back as well.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, _schema(docs, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each row's token ids stand for; null ids give an empty text."""
    file = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            back = codec(file.value).decode
            texts = [back(x.values.to_pylist() if x.is_valid else []) for x in batch.column(ids)]
            yield _with_column(batch, text, pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, _schema(encoded, text, T.StringType()))
