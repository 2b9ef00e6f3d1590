"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

Components become integers first, so distances are exact and ties are the same everywhere. Vectors
lie in clusters, so many parts fall into the same cell of a coarse grid. A cell remembers which
entries can be the nearest of any point in it: those whose least distance to the cell isn't above
the greatest distance of some other entry. Only these are compared with the parts in it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Integer steps for each unit of a component.
STEPS = 256
# Cells that a task remembers for one part before it starts afresh.
_CELLS = 1 << 14
# Larger integers are compared by arithmetic of any length. Beyond 10**30 steps components count as that.
_LARGE = 1 << 24
_LARGEST = 1e30


@dataclass(frozen=True)
class Codebooks:
    """Entries for each part of a vector: integer arrays of shape (entries, width of a part). `length` is that of the vectors."""

    length: int
    books: tuple[np.ndarray, ...]

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.books for x in book.ravel()).encode()).hexdigest()


def _integers(vectors: pa.Array, length: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows have that length, their components as integers); zeros fill up the last part."""
    lengths = np.diff(np.asarray(vectors.offsets))
    fits = np.flatnonzero((lengths == length) & (lengths > 0) & np.asarray(vectors.is_valid()))
    values = vectors.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(fits), length)
    steps = np.clip(np.floor(np.clip(values, -_LARGEST, _LARGEST) * STEPS), -_LARGEST, _LARGEST)
    if np.abs(steps).max(initial=0) < _LARGE:
        steps = steps.astype(np.int64)
    else:
        steps = np.array([int(x) for x in steps.ravel()], object).reshape(steps.shape)
    return fits, np.pad(steps, ((0, 0), (0, -length % parts)))


class _Cells:
    """Nearest entries of one codebook for many parts of vectors, with the candidates of each grid cell kept."""

    def __init__(self, book: np.ndarray):
        self.book = book
        self.size = max(1, int(np.median(book.astype(np.float64).std(axis=0)))) if book.size else 1
        self.known: dict[bytes, int] = {}
        self.first, self.count, self.entries = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, cells: np.ndarray) -> None:
        """Keep which entries no other entry beats everywhere in these new cells."""
        low = (cells * self.size)[:, None]
        high = low + self.size - 1
        least = (np.maximum(np.maximum(low - self.book, self.book - high), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(self.book - low), np.abs(high - self.book)) ** 2).sum(axis=2).min(axis=1)
        cell, entry = np.nonzero(least <= most[:, None])
        count = np.bincount(cell, minlength=len(cells))
        self.first = np.concatenate((self.first, len(self.entries) + np.cumsum(count) - count))
        self.count, self.entries = np.concatenate((self.count, count)), np.concatenate((self.entries, entry))

    def _numbers(self, cells: np.ndarray) -> np.ndarray:
        names = np.ascontiguousarray(cells).view(f"V{cells.itemsize * cells.shape[1]}").ravel()
        names, which = np.unique(names, return_inverse=True)
        names = [x.tobytes() for x in names]
        if len(self.known) > _CELLS:
            self.__init__(self.book)
        new = [x for x in names if x not in self.known]
        for at in range(0, len(new), 1024):
            some = new[at : at + 1024]
            self.known.update(zip(some, range(len(self.first), len(self.first) + len(some))))
            self._learn(np.frombuffer(b"".join(some), cells.dtype).reshape(len(some), -1))
        return np.array([self.known[x] for x in names], np.int64)[which]

    def nearest(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) for each part; of equally near entries the first."""
        if values.dtype == object or self.book.dtype == object:
            distance = ((values.astype(object)[:, None] - self.book.astype(object)) ** 2).sum(axis=2)
            entry = distance.argmin(axis=1).astype(np.int64)
            return entry, distance[np.arange(len(values)), entry]
        if not values.shape[1] or not len(values):
            return np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
        cell = self._numbers(values // self.size)
        count = self.count[cell]
        starts = np.cumsum(count) - count
        entry = self.entries[np.arange(count.sum()) - np.repeat(starts - self.first[cell], count)]
        distance = ((np.repeat(values, count, axis=0) - self.book[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, starts)
        best = np.flatnonzero(distance == np.repeat(least, count))
        row = np.repeat(np.arange(len(values)), count)[best]
        return entry[best[np.searchsorted(row, np.arange(len(values)))]], least


def _assigned(batches, column: str, books: Codebooks):
    """For each batch: the batch, which rows are coded, their integers by part, and entries and distances of each part."""
    cells = [_Cells(book) for book in books.books]
    for batch in batches:
        for at in range(0, len(batch), 4096):
            some = batch.slice(at, 4096)
            rows, steps = _integers(some.column(column), books.length, len(cells))
            values = np.split(steps, len(cells), axis=1)
            yield some, rows, values, [c.nearest(v) for c, v in zip(cells, values)]


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor has null or non-finite components."""
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _refined(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of the parts it is nearest to, rounded down. What returns is one sum for each entry."""

    def sums(batches):
        total: dict[tuple[int, int], list] = {}
        for _, _, values, nearest in _assigned(batches, "vector", books):
            for part, (value, (entry, _)) in enumerate(zip(values, nearest)):
                for e in np.unique(entry):
                    held = total.setdefault((part, int(e)), [0, 0])
                    held[0] += int((entry == e).sum())
                    held[1] = held[1] + value[entry == e].astype(object).sum(axis=0)
        for (part, entry), (n, summed) in total.items():
            # Sums of any length are passed on as a high and a low half.
            high, low = [int(x) >> 48 for x in summed], [int(x) & (1 << 48) - 1 for x in summed]
            as_decimal = lambda v: pa.array([v], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([entry], pa.int32()), pa.array([n], pa.int64()), as_decimal(high), as_decimal(low)], ["part", "entry", "n", "high", "low"])

    found = rows.select("vector").mapInArrow(sums, "part int, entry int, n long, high array<decimal(38,0)>, low array<decimal(38,0)>")
    width = books.books[0].shape[1]
    totals = [F.sum(F.col(half)[k]).alias(f"{half}{k}") for half in ("high", "low") for k in range(width)]
    new = [book.astype(object) for book in books.books]
    for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        new[r.part][r.entry] = [((int(r[f"high{k}"]) << 48) + int(r[f"low{k}"])) // r.n for k in range(width)]
    return Codebooks(books.length, tuple(_compact(book) for book in new))


def _compact(book: np.ndarray) -> np.ndarray:
    return book.astype(np.int64) if all(abs(x) < _LARGE for x in book.ravel()) else book.astype(object)


def fit(rows: DataFrame, row_id: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start as the parts of the vectors with the smallest ids and are refined over all rows.

    The first vector that isn't empty sets the length. If `parts` doesn't divide it, zeros fill up the last part.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits for each part, so a codebook has 1 to 256 entries")
    rows = usable(rows, vector).select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(F.size("vector") > 0)
    order = [F.asc_nulls_last("id"), F.asc("vector")]
    one = rows.orderBy(*order).limit(1).collect()
    length = len(one[0].vector) if one else 0
    first = rows.where(F.size("vector") == length).orderBy(*order).limit(entries).collect()
    if not first:
        return Codebooks(0, (np.zeros((1, 0), np.int64),) * parts)
    _, steps = _integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), length, parts)
    books = Codebooks(length, tuple(_compact(x) for x in np.split(steps, parts, axis=1)))
    for _ in range(rounds):
        books = _refined(rows, books)
    return books


def encoded(rows: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    """The rows with a usable vector, with `code` (two hexadecimal digits for each part) and `error`, the squared distance to what it stands for, in steps.

    Both are null for vectors of another length than the codebooks'. An error beyond 64 bits counts as the greatest 64-bit integer.
    """
    names = [c for c in rows.columns if c not in ("code", "error")]
    kept = usable(rows, vector).select(*names, F.col(vector).cast("array<double>").alias("code"))

    def code(batches):
        for batch, at, _, nearest in _assigned(batches, "code", books):
            codes, errors = np.full(len(batch), None, object), np.full(len(batch), None, object)
            if len(at):
                digits = np.stack([entry for entry, _ in nearest], axis=1).astype(np.uint8)
                codes[at] = [x.tobytes().hex() for x in digits]
                errors[at] = [min(int(x), (1 << 63) - 1) for x in sum(distance for _, distance in nearest)]
            columns = [*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "code", "error"])

    schema = kept.select(*names).schema.add("code", "string").add("error", "long")
    return kept.mapInArrow(code, schema)


def decoded(code: str, books: Codebooks) -> np.ndarray:
    """The vector that a code stands for: the middle of the integer steps of its entries."""
    steps = np.concatenate([book[int(code[2 * k : 2 * k + 2], 16)] for k, book in enumerate(books.books)])
    return (steps[: books.length].astype(np.float64) + 0.5) / STEPS
