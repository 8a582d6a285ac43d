"""Near-duplicate documents: a join on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands, as many and as long as the wanted recall asks for, and
documents that agree on a whole band are candidates. Each candidate pair is verified on the full
n-gram sets, once: in the first band that both share. Equal texts are one class throughout.

Pairs never become rows. Large buckets are cut into blocks, every two of which are compared in
one step, and a step only reports each member's number of links and its smallest neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.components import nearest_reach, resolve_groups
from carestats.llm.text_arrays import BASE, add_columns, flat_bytes, mixed, runs_of, word_hashes
from carestats.session import new_run_dir

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.998
#: Rows of a band: more make fewer chance candidates, but need more bands.
BAND_ROWS = 5
#: Members of a block; a step compares two blocks at most.
BLOCK = 256
#: Distinct n-grams that are counted at a time in a step.
COLUMNS = 8_192


def band_count(similarity: float, recall: float, rows: int) -> int:
    """Bands of ``rows`` rows so that a pair at ``similarity`` shares one with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def gram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of all texts, sorted for each, and where each text's begin.

    A text with fewer words is one n-gram by itself, as is one without any word. An empty text
    has none.
    """
    one, first = word_hashes(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    joined = one[: max(0, len(one) - words + 1)].copy()
    for i in range(1, words):
        joined = joined * BASE + one[i : i + len(joined)]
    whole = text[: len(joined)] == text[words - 1 :] if len(joined) else np.zeros(0, bool)
    grams, owner = [mixed(joined[whole])], [text[: len(joined)][whole]]
    size = np.diff(flat_bytes(texts)[1])
    for i in np.flatnonzero((np.diff(first) < words) & (size > 0)):
        own = one[first[i] : first[i + 1]] if first[i + 1] > first[i] else np.frombuffer(texts[int(i)].as_py().strip().encode() or b" ", np.uint8)
        value = np.array([len(own)], np.uint64)
        for x in own.astype(np.uint64):
            value = mixed(value * BASE + x)
        grams.append(value)
        owner.append(np.array([i], np.uint64))
    bits = np.uint64(max(1, len(texts).bit_length()))
    pairs = np.unique((np.concatenate(owner) << (np.uint64(64) - bits)) | (np.concatenate(grams) >> bits))
    bounds = np.searchsorted(pairs >> (np.uint64(64) - bits), np.arange(len(texts) + 1, dtype=np.uint64))
    return (pairs << bits) >> np.uint64(32), bounds


def band_keys(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> list[np.ndarray | None]:
    """For each text the hashes of its bands; none for a text without n-grams."""
    some = np.flatnonzero(np.diff(bounds))
    factors = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * BASE).astype(np.uint32).reshape(-1, 2)
    keys: list[np.ndarray | None] = [None] * (len(bounds) - 1)
    if not len(some):
        return keys
    x = grams.astype(np.uint32)
    found = np.empty((bands, len(some)), np.uint64)
    for band in range(bands):
        key = np.full(len(some), band, np.uint64)
        for a, b in factors[band * rows : (band + 1) * rows]:
            key = mixed(key * BASE + np.minimum.reduceat((x ^ b) * (a | np.uint32(1)), bounds[some]))
        found[band] = key
    for i, own in zip(some, found.T.astype(np.int64), strict=True):
        keys[i] = own
    return keys


def sketch(docs: DataFrame, similarity: float, recall: float, words: int) -> DataFrame:
    """``doc_id``, ``key`` (equal for equal texts only) and ``bands`` of every document."""
    bands = band_count(similarity, recall, BAND_ROWS)

    def keys(texts: pa.Array) -> list:
        return [pa.array(band_keys(*gram_sets(texts, words), bands, BAND_ROWS), pa.list_(pa.int64()))]

    return add_columns(docs.select("doc_id", "text", text_key().alias("key")), {"bands": "array<long>"}, keys).drop("text")


def text_key() -> F.Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def shared_grams(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """How many n-grams each pair of ``sets`` shares, as a matrix; exact where ``pairs`` is true."""
    n = len(sets)
    shared = np.zeros((n, n), np.float32)
    if pairs.sum() <= 2 * n:
        for i, j in np.argwhere(pairs):
            shared[i, j] = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return shared
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = count > 1
    kept = repeated[column]
    column, owner = (np.cumsum(repeated) - 1)[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(repeated.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((n, COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def link_members(sets: list[np.ndarray], bands: np.ndarray, block: np.ndarray, copies: np.ndarray, band: int, across: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each member of a step to members first met here, and the smallest member it reaches.

    A step across two blocks leaves out pairs within either; they have a step of their own.
    """
    n = len(sets)
    pairs = np.triu(np.ones((n, n), bool), 1)
    if across:
        pairs &= block[:, None] != block[None, :]
    for earlier in range(band):
        pairs &= bands[:, None, earlier] != bands[None, :, earlier]
    if not pairs.any():
        return np.zeros(n, np.int64), np.arange(n)
    size = np.array([len(s) for s in sets], np.float64)
    shared = shared_grams(sets, pairs)
    linked = pairs & (shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6)
    linked |= linked.T
    return linked @ copies, nearest_reach(linked)


def steps_of(classes: DataFrame) -> DataFrame:
    """Members of every comparison to make: one row for each step that a class takes part in.

    Buckets with the same members in several bands are compared in the first of them.
    """
    members = classes.where("bands IS NOT NULL").select("key", "copies", "bands", F.posexplode("bands").alias("band", "bucket"))
    shared = (
        members.groupBy("band", "bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("who"), F.min("key").alias("least"))
        .where("size > 1").groupBy("size", "who", "least").agg(F.min(F.struct("band", "bucket")).alias("at")).select("size", "at.*")
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    return (
        members.join(shared, ["band", "bucket"]).withColumn("blocks", blocks).withColumn("block", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("key", "copies", "bands", "band", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def near_duplicate_links(docs: DataFrame, classes: DataFrame, similarity: float, words: int) -> DataFrame:
    """``key``, ``links`` and ``reach`` (a linked class or itself), a row for each step of a class."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-documents")
    steps_of(classes).write.parquet(path)
    steps = spark.read.parquet(path)
    compared = classes.select(F.col("key").alias("own"), "least_id").join(steps.select(F.col("key").alias("own")), "own", "left_semi")
    keyed = docs.select("doc_id", text_key().alias("key"), "text")
    texts = keyed.join(compared, (F.col("key") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("least_id"))).select("key", "text")
    sets = add_columns(texts, {"grams": "binary"}, lambda own: [_set_bytes(own, words)]).select("key", "grams").dropDuplicates(["key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in runs_of(batches, ["band", "bucket", "low", "high"]):
            keys = step["key"].to_pylist()
            grams = [np.frombuffer(x.as_buffer(), "<u4") for x in step["grams"]]
            block = step["block"].to_numpy()
            bands = np.array(step["bands"].to_pylist())
            links, reach = link_members(grams, bands, block, step["copies"].to_numpy(), step["band"][0].as_py(), step["low"][0] != step["high"][0], similarity)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in found], pa.binary()), pa.array(links[found], pa.int64()), pa.array([keys[reach[i]] for i in found], pa.binary())],
                ["key", "links", "reach"],
            )

    place = ["band", "bucket", "low", "high"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        steps.join(sets, "key").repartition(partitions, *place).sortWithinPartitions(*place, "key")
        .mapInArrow(compare, "key binary, links long, reach binary")
    )


def _set_bytes(texts: pa.Array, words: int) -> pa.Array:
    grams, bounds = gram_sets(texts, words)
    data = grams.astype("<u4")
    return pa.array([np.unique(data[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Every document with its class of equal texts, its links and its group of near-duplicates.

    Returns doc_id, key, class_id (the smallest id with this text), n_links (other documents
    whose similarity to it reaches ``similarity``, equal texts included), group_id (the smallest id
    that links lead to) and kept (whether it is that document). Words are compared with A-Z in lower
    case. Null and empty texts link with nothing and are kept. A null id counts as the largest; of
    several texts with the smallest id of a group, one is kept.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near-documents")
    sketch(docs, similarity, recall, words).write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = sketches.groupBy("key").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    written = new_run_dir(spark, "near-documents")
    near_duplicate_links(docs, classes, similarity, words).write.parquet(written)
    groups = resolve_groups(classes.withColumn("empty", F.col("bands").isNull()).drop("bands"), spark.read.parquet(written))
    alone = F.col("empty")
    return sketches.select("doc_id", "key").join(groups, "key").select(
        "doc_id", "key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least_id")).alias("class_id"),
        F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("group_id")) & (F.col("key") == F.col("group_key"))).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their near-duplicates: five words, similarity 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("key")
