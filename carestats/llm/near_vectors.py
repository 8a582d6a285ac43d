"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random lines. Around a vector, a window on each line catches a
near one with a known probability, so two vectors whose windows collide on enough lines are
candidates; how many is calibrated to the wanted recall. Candidates are verified by their exact
cosine. The order on the first line also decides which vectors meet at all: a line is cut into
cells as wide as its window, and only neighbouring cells are compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.components import nearest_reach, resolve_groups
from carestats.llm.text_arrays import runs_of
from carestats.session import new_run_dir

SIMILARITY, RECALL = 0.93, 0.999
LINES = 32
#: Half a window, in standard deviations of what two vectors just similar enough differ by.
WINDOW, FIRST_WINDOW = 2.0, 3.5
#: Vectors of a block; a step compares two blocks at most.
BLOCK = 2_048
ROWS = 128


def needed_collisions(lines: int, recall: float) -> int:
    """The most collisions that a pair just similar enough reaches with probability ``recall``."""
    p = erf(WINDOW / sqrt(2))
    missed = 0.0
    for count in range(lines + 1):
        missed += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


def directions(size: int) -> np.ndarray:
    """The lines for vectors of ``size`` components; the same in every task."""
    return np.random.default_rng(size).standard_normal((size, LINES + 1))


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length one, in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def link_vectors(x: np.ndarray, copies: np.ndarray, side: np.ndarray, similarity: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's links in a step, and the smallest member it reaches.

    ``side`` tells the two blocks of a step apart; a step of a single block has one side only.
    """
    width = np.float32(WINDOW * sqrt(2 - 2 * similarity))
    lines = (x @ directions(x.shape[1])[:, 1:]).astype(np.float32).T.copy()
    needed = needed_collisions(LINES, recall)
    linked = np.zeros((len(x), len(x)), bool)
    across = side.min() != side.max()
    queries, data = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if across else (np.arange(len(x)),) * 2
    for start in range(0, len(queries), ROWS):
        own = queries[start : start + ROWS]
        count = np.zeros((len(own), len(data)), np.int8)
        for line in lines:
            count += np.abs(line[own, None] - line[None, data]) <= width
        i, j = np.nonzero(count >= needed)
        i, j = own[i], data[j]
        for part in range(0, len(i), 100_000):
            a, b = i[part : part + 100_000], j[part : part + 100_000]
            near = (np.einsum("ij,ij->i", x[a], x[b]) >= similarity) & (a != b)
            linked[a[near], b[near]] = linked[b[near], a[near]] = True
    return linked @ copies, nearest_reach(linked)


def with_cells(classes: DataFrame, similarity: float) -> DataFrame:
    """``classes`` with the cell of their vector on the first line."""
    width = FIRST_WINDOW * sqrt(2 - 2 * similarity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.zeros(len(batch), np.int64)
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                cell[own] = np.floor(unit_vectors(batch["embedding"].take(pa.array(own))) @ directions(int(size))[:, 0] / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    return classes.mapInArrow(place, "key string, label int, embedding array<float>, size int, copies long, least_id long, cell long")


def near_duplicate_links(cells: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``key``, ``links`` and ``reach`` for each step of a class that found links."""
    place = ["label", "size", "low_cell", "low_block", "high_cell", "high_block"]
    same = ["label", "size", "cell"]
    counts = cells.groupBy(same).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = cells.join(counts, same).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("long")).drop("blocks")
    met = own.withColumn("other", F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])))
    here, there = F.struct("cell", "block"), F.struct(F.col("other").alias("cell"), F.col("other_block").alias("block"))
    steps = (
        met.join(counts.select("label", "size", F.col("cell").alias("other"), "blocks"), ["label", "size", "other"])
        .withColumn("other_block", F.explode(F.expr("sequence(0L, blocks - 1L)")))
        .withColumn("low", F.least(here, there)).withColumn("high", F.greatest(here, there)).withColumn("side", (here > F.col("low")).cast("int"))
        .select("key", "copies", "embedding", "side", "label", "size", *[F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("low", "high") for part in ("cell", "block")])
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in runs_of(batches, place):
            links, reach = link_vectors(unit_vectors(step["embedding"].combine_chunks()), step["copies"].to_numpy(), step["side"].to_numpy(), similarity, recall)
            found = np.flatnonzero(links)
            keys = step["key"].combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(found)), pa.array(links[found]), keys.take(pa.array(reach[found]))], ["key", "links", "reach"])

    partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return steps.repartition(partitions, *place).sortWithinPartitions(*place, "key").mapInArrow(compare, "key string, links long, reach string")


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding, label) with its links and its group.

    Vectors link if their labels are equal and their cosine reaches ``similarity``. Those without
    label, of length zero, or with null or non-finite components link with nothing, nor do vectors
    of different sizes. Equal vectors are compared as one. Returns vec_id, n_links (other vectors
    linked directly), component_id (the smallest vec_id that links lead to) and kept.
    """
    spark = vectors.sparkSession
    sound = F.expr("label IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity') AND x IS NOT NULL) AND exists(embedding, x -> x != 0)")
    hashes = [F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2)]
    keyed = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>").alias("embedding")).withColumn(
        "key", F.when(sound, F.concat_ws(" ", *hashes))
    )
    classes = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    ).select("key", "label", "embedding", F.size("embedding").alias("size"), "copies", "least_id")
    path, found = new_run_dir(spark, "near-vectors"), new_run_dir(spark, "near-vectors")
    with_cells(classes, similarity).write.parquet(path)
    cells = spark.read.parquet(path)
    near_duplicate_links(cells, similarity, recall).write.parquet(found)
    groups = resolve_groups(cells.select("key", "least_id", "copies"), spark.read.parquet(found))
    component = F.when(F.col("group_id").isNull(), F.col("vec_id")).otherwise(F.col("group_id"))
    return keyed.select("vec_id", "key").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings with their near-duplicates of the same label."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
