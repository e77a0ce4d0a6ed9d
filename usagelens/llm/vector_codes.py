"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

1. Vectors become integers, floor(scale * x), and all sums and distances are exact. The rows of an Arrow
   batch form a page. For each part, a page's points are sorted along a Hilbert curve and cut
   into flat blocks of BLOCK points, which keep the least and greatest coordinates (their box) and the
   sum of their points. Pages are written once and read by every round.
2. In each round, the distances from a block's box to the entries give a shortlist: an entry is on it if its nearest
   possible point is no farther than the farthest possible one of the best entry. A block with one entry on its
   list is counted by its sum alone. The points of the others are compared with their shortlists.
3. The sums of an entry meet in an aggregate of fixed size, and the last pass writes each row's code.

The codebooks start as the parts of the vectors with the smallest ids. They hold parts x entries points, whatever the
number of vectors, so they travel with the tasks.

Defined results: vectors that are null, hold a null or non-finite component, have another length than
``dimensions`` or a component of 2**24 / scale or more take no part, and neither do rows without an id. Distances tie to
the lower entry. Repeated rows count each. With fewer vectors than entries there are as many entries as vectors, and an
empty table gives an empty result. Other columns pass through; ``code`` and ``error`` of the input are replaced.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.llm.components import written

#: Points of a block, and the bits of each coordinate that order them along the curve.
BLOCK, CURVE_BITS = 32, 8
#: Pairs of a block and an entry whose distances are held at once.
PAIRS_AT_ONCE = 4096
#: Integers below this keep every sum of squares and its entry's number within 64 bits.
LIMIT = 1 << 24
ARRAYS = ("_order", "_points", "_low", "_high", "_sums")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of each row, whose coordinates are below ``2**bits``."""
    axes = points.T.astype(np.uint64)
    for level in range(bits - 1, 0, -1):
        turn, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in axes:
            mirrored = (axis & turn) != 0
            swapped = np.where(mirrored, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(mirrored, below, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(axes.shape[1], np.uint64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    axes ^= flips
    keys = np.zeros(axes.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << np.uint64(1)) | ((axis >> np.uint64(level)) & np.uint64(1))
    return keys


@dataclass
class Blocks:
    """One part of a page's vectors: sorted points, and the boxes and sums of their blocks."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        low, high = points.min(0), points.max(0)
        bits = max(1, min(CURVE_BITS, 63 // points.shape[1]))
        order = np.argsort(hilbert_keys((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1), bits), kind="stable")
        points, firsts = points[order], np.arange(0, len(points), BLOCK)
        boxes = (f.reduceat(points, firsts) for f in (np.minimum, np.maximum, np.add))
        return cls(order.astype(np.int32), points, *boxes)

    def shortlists(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a block and an entry that can be nearest to one of its points, by block."""
        low, high = self.low[:, None], self.high[:, None]
        gap = np.maximum(np.maximum(low - book, book - high), 0)
        reach = np.maximum(np.abs(book - low), np.abs(high - book))
        return np.nonzero((gap**2).sum(2) <= (reach**2).sum(2).min(1)[:, None])

    def nearest(self, book: np.ndarray, blocks: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Points of the listed blocks with their nearest entry and its squared distance."""
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        while len(cuts):
            held = max(1, np.searchsorted(cuts, cuts[0] + PAIRS_AT_ONCE))
            end = cuts[held] if held < len(cuts) else len(blocks)
            pairs = slice(cuts[0], end)
            at = blocks[pairs, None] * BLOCK + np.arange(BLOCK)
            known = np.minimum(at, len(self.points) - 1)
            found = ((self.points[known] - book[entries[pairs], None]) ** 2).sum(2) * len(book) + entries[pairs, None]
            found = np.minimum.reduceat(found, cuts[:held] - cuts[0])
            at = at[cuts[:held] - cuts[0]]
            real = at < len(self.points)
            yield at[real], found[real] % len(book), found[real] // len(book)
            cuts = cuts[held:]

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the points nearest to each entry."""
        sums, counts = np.zeros(book.shape, np.int64), np.zeros(len(book), np.int64)
        blocks, entries = self.shortlists(book)
        alone = np.bincount(blocks, minlength=len(self.low))[blocks] == 1
        sizes = np.minimum(len(self.points) - blocks[alone] * BLOCK, BLOCK)
        np.add.at(sums, entries[alone], self.sums[blocks[alone]])
        np.add.at(counts, entries[alone], sizes)
        for at, entry, _ in self.nearest(book, blocks[~alone], entries[~alone]):
            np.add.at(sums, entry, self.points[at])
            np.add.at(counts, entry, 1)
        return sums, counts


@dataclass
class Codebooks:
    """Entries by part, number and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _pages(usable: DataFrame, dimensions: int, parts: int, scale: int) -> DataFrame:
    """A row for each batch of vectors: lists of the other columns, and the blocks of every part."""
    others = [f for f in usable.schema if f.name != "_vector"]
    schema = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in others] + [T.StructField(a, T.ArrayType(T.BinaryType())) for a in ARRAYS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers = np.floor(batch.column("_vector").flatten().to_numpy().astype(np.float64) * scale).astype(np.int64)
            found = [Blocks.of(p) for p in np.split(numbers.reshape(-1, dimensions), parts, axis=1)]
            whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
            columns = {f.name: whole(batch.column(f.name)) for f in others}
            for name in ARRAYS:
                kind = np.int64 if name == "_sums" else np.int32
                columns[name] = whole(pa.array([getattr(b, name[1:]).astype(kind).tobytes() for b in found], pa.binary()))
            yield pa.RecordBatch.from_pydict(columns)

    return usable.mapInArrow(run, schema)


def _blocks(batch: pa.RecordBatch, row: int, width: int) -> Iterator[Blocks]:
    """The blocks of each part of one page."""
    for raw in zip(*(batch.column(name)[row].as_py() for name in ARRAYS), strict=True):
        order, *points = (np.frombuffer(r, np.int64 if name == "_sums" else np.int32) for r, name in zip(raw, ARRAYS, strict=True))
        yield Blocks(order, *(p.reshape(-1, width).astype(np.int64) for p in points))


def _improved(pages: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the points nearest to them; unused ones stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for part, blocks in enumerate(_blocks(batch, row, books.shape[2])):
                    more, used = blocks.totals(books[part])
                    sums[part] += more
                    counts[part] += used
        at = np.flatnonzero(np.repeat(counts.ravel(), books.shape[2]))
        columns = [at, sums.ravel()[at], counts.ravel()[at // books.shape[2]]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["at", "sum", "points"])

    totals = pages.select(*ARRAYS).mapInArrow(run, "at long, sum long, points long")
    better = books.copy()
    for r in totals.groupBy("at").agg(F.sum("sum").alias("sum"), F.sum("points").alias("points")).collect():
        better.flat[r["at"]] = r["sum"] // r["points"]
    return better


def _codes(pages: DataFrame, books: np.ndarray, kept: T.StructType) -> DataFrame:
    """Every vector's other columns with its code and error."""
    schema = T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes, errors = [], 0
                for book, blocks in zip(books, _blocks(batch, row, books.shape[2]), strict=True):
                    code, error = np.zeros(len(blocks.order), np.uint8), np.zeros(len(blocks.order), np.int64)
                    for at, entry, distance in blocks.nearest(book, *blocks.shortlists(book)):
                        code[blocks.order[at]], error[blocks.order[at]] = entry, distance
                    codes.append(code)
                    errors = errors + error
                columns = {f.name: batch.column(f.name)[row].values for f in kept}
                columns["code"] = pa.array([c.tobytes().hex() for c in np.stack(codes, axis=1)], pa.string())
                yield pa.RecordBatch.from_pydict(columns | {"error": pa.array(errors, pa.int64())})

    return pages.mapInArrow(run, schema)


def compress(
    vectors: DataFrame,
    dimensions: int,
    key: str = "id",
    vector: str = "vector",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, Codebooks]:
    """Adds ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what it stands for.

    ``parts`` divides ``dimensions``, and ``entries`` is at most 256. The vector itself is left out of the result.
    """
    if dimensions % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the dimensions, and a codebook has 1 to 256 entries")
    fits = F.forall("_vector", lambda x: F.coalesce(F.abs(x.cast("double")) < (LIMIT - 1) / scale, F.lit(False)))
    usable = vectors.withColumn("_vector", F.col(vector)).drop(vector, "code", "error")
    usable = usable.where(F.col(key).isNotNull() & (F.size("_vector") == dimensions)).where(fits)
    first = usable.select(F.col(key), "_vector").orderBy(key, "_vector").limit(entries).collect()
    numbers = np.floor(np.array([r["_vector"] for r in first], np.float64).reshape(-1, parts, dimensions // parts) * scale)
    books = numbers.astype(np.int64).transpose(1, 0, 2).copy()
    pages = written(_pages(usable, dimensions, parts, scale), "vector-pages")
    for _ in range(rounds if len(first) else 0):
        books = _improved(pages, books)
    return _codes(pages, books, usable.drop("_vector").schema), Codebooks(books)
