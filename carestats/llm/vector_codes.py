"""Vectors compressed to short codes: each part of a vector becomes the index of a near entry.

Vectors are cut into equal parts, and each part position has a codebook of its own, refined by
rounds of assigning all parts to their nearest entries and averaging these parts. Arithmetic is
in integers, so results depend neither on the order of rows nor on how they are dealt to tasks.

The nearest entry is found through a grid. A part falls into a coarse cell; for each cell it is
worked out once which entries can be nearest to any point of the cell: those whose least distance
to its box does not exceed the smallest of all greatest distances. Tasks remember that by cell
and compare a part with these few entries only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.text_arrays import BLOCK_BYTES
from carestats.session import new_run_dir

#: Integers for a component of 1; parts of a vector; entries of a codebook; rounds of refinement.
SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
#: Cells that a task remembers for each part position before it starts anew.
REMEMBERED = 20_000


class NearestEntries:
    """Finds the nearest of ``entries`` (one row each), the first one in case of a tie."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Cells about as wide as entries are apart: narrower ones repeat too rarely, wider ones exclude too little.
        spread = float(np.median(entries.max(axis=0) - entries.min(axis=0)))
        self.width = max(1, int(spread / 2 / len(entries) ** (1 / entries.shape[1])))
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(self.entries)), bool)

    def possibly_nearest(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, whether an entry can be nearest to a point of it."""
        low = (cells * self.width)[:, None]
        high = low + self.width - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        return (nearest**2).sum(axis=2) <= (farthest**2).sum(axis=2).min(axis=1, keepdims=True)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry and the squared distance to it, for each point."""
        cells, own = np.unique(np.floor_divide(points, self.width), axis=0, return_inverse=True)
        keys = [cell.tobytes() for cell in cells]
        if len(self.rows) + len(keys) > REMEMBERED:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self.rows]
        if new:
            self.rows.update((keys[i], len(self.possible) + n) for n, i in enumerate(new))
            self.possible = np.concatenate([self.possible, self.possibly_nearest(cells[new])])
        at = np.fromiter((self.rows[key] for key in keys), np.int64, len(keys))
        point, entry = np.nonzero(self.possible[at[own.ravel()]])
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        first = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(distance, first)
        hits = np.flatnonzero(distance == least[point])
        return entry[hits[np.searchsorted(point[hits], np.arange(len(points)))]], least


def integer_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal size as integers: vector, part, place in the part.

    Components are held to the range in which squared distances fit 64 bits. A size that ``parts``
    does not divide is filled up with zeros.
    """
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    limit = isqrt(2**62 // x.shape[1]) // 2
    x = np.clip(np.floor(x * SCALE), -limit, limit).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, BLOCK_BYTES // (8 * size))
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _refined(vectors: DataFrame, books: np.ndarray, size: int) -> np.ndarray:
    """The codebooks after one round: every used entry is the mean, rounded down, of its parts."""
    parts, entries, width = books.shape
    places = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in _slices(batches, size):
            x = integer_parts(batch["embedding"], parts)
            for part, finder in enumerate(finders):
                found, _ = finder.find(x[:, part])
                count[part] += np.bincount(found, minlength=entries)
                np.add.at(total[part], found, x[:, part])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", *places])

    schema = ", ".join(f"{name} long" for name in ("part", "entry", "n", *places))
    sums = vectors.select("embedding").mapInArrow(add_up, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *places)])
    refined = books.copy()
    for row in sums.collect():  # at most one row per entry
        refined[row.part, row.entry] = [row[c] // row.n for c in places]
    return refined


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, label, embedding) and the codebooks (part, entry, place).

    A codebook starts as the parts of the vectors with the smallest ids (null last). Vectors that
    are null or hold null or non-finite components are left out. Those of another size than the
    first one that is not empty have neither code nor error. Returns vec_id, label, code (two
    hexadecimal digits for each part), error (squared distances to the entries, summed) and
    label_error (the errors of all vectors with this label, null being one), null if a sum leaves
    the range of long. Without vectors there are no codes and the codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    sound = F.expr("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(sound)
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = vectors.where(F.size("embedding") > 0).orderBy(*order).select(F.size("embedding")).first()
    size = first[0] if first else 0
    alike = vectors.where(F.size("embedding") == size)
    start = [row.embedding for row in alike.orderBy(*order).limit(entries).collect()] if size else []
    if not start:
        return vectors.select("vec_id", "label", *[F.lit(None).cast(t).alias(c) for c, t in (("code", "string"), ("error", "long"), ("label_error", "long"))]), np.zeros((parts, 0, 0), np.int64)
    books = integer_parts(pa.array(start, pa.list_(pa.float64())), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _refined(alike, books, size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntries(book) for book in books]
        for batch in _slices(batches, size):
            x = integer_parts(batch["embedding"], parts)
            codes, errors = zip(*(finder.find(x[:, part]) for part, finder in enumerate(finders)), strict=True)
            digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
            code = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(code), pa.array(sum(errors))], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    others = vectors.where(F.size("embedding") != size).select("vec_id", "label", F.lit(None).cast("string"), F.lit(None).cast("long"))
    spark = vectors.sparkSession
    path, sums = new_run_dir(spark, "vector-codes"), new_run_dir(spark, "vector-codes")
    alike.mapInArrow(encode, schema).union(others).write.parquet(path)
    coded = spark.read.parquet(path)
    # Written by itself, so that Spark knows the size of the sums before it decides how to join them.
    coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error")).write.parquet(sums)
    by_label = spark.read.parquet(sums)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label"), books


def codebooks_hash(books: np.ndarray) -> str:
    """SHA-256 of all integers of the codebooks in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings as codes, with the hash of the codebooks that decode them."""
    codes, books = compress_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(codebooks_hash(books)).alias("codebooks_sha256"))
