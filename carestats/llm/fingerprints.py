"""Document fingerprints by winnowing.

Every run of ``GRAM`` bytes is hashed, and of each ``WINDOW`` neighbouring hashes the smallest
is kept, the rightmost one if several are equal. Two texts that share a passage of
``GRAM + WINDOW - 1`` bytes therefore share a kept hash, at a known position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.text_arrays import BLOCK_BYTES, add_columns, span_hashes

GRAM, WINDOW = 24, 32
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
LOW = np.uint64(0xFFFFFFFF)


def winnow(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the kept 32-bit hashes and their byte positions, in order of position.

    A text shorter than a gram is one gram by itself; an empty one keeps nothing.
    """
    pad = bytes(GRAM + WINDOW)
    flat = np.frombuffer(pad.join([*texts, b""]), np.uint8)
    size = np.array([len(x) for x in texts], np.int64)
    start = np.cumsum(size + len(pad)) - size - len(pad)
    grams = np.where(size > 0, np.maximum(1, size - GRAM + 1), 0)
    text = np.repeat(np.arange(len(texts)), grams)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(grams) - grams, grams)
    at = start[text] + nth
    hashes = span_hashes(flat, at, at + GRAM) >> np.uint64(32)
    least = np.full(len(flat), NONE)
    # The smaller of two values has the smaller hash, or else the larger position.
    least[at] = (hashes << np.uint64(32)) | (LOW - nth.astype(np.uint64))
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    whole = at[nth <= np.maximum(0, grams - WINDOW)[text]]
    owner = text[nth <= np.maximum(0, grams - WINDOW)[text]]
    found = least[whole]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    cuts = np.searchsorted(owner, np.arange(1, len(texts)))
    return list(zip(np.split((found >> np.uint64(32)).astype(np.uint32), cuts), np.split((LOW - (found & LOW)).astype(np.int64), cuts), strict=True))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes of two fingerprints as a part of all; 1 for two empty ones."""
    both = len(np.intersect1d(a, b))
    every = len(np.unique(a)) + len(np.unique(b)) - both
    return both / every if every else 1.0


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``hashes`` and ``positions``: the kept hashes of ``text`` and where they begin."""

    def keep(texts: pa.Array) -> list:
        found = winnow([(x or "").encode() for x in texts.to_pylist()])
        return [pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())), pa.array([p for _, p in found], pa.list_(pa.int64()))]

    return add_columns(docs, {"hashes": "array<long>", "positions": "array<long>"}, keep)


def with_successors(docs: DataFrame) -> DataFrame:
    """``docs`` dealt to one partition per range of descending ids, each in order, for reading on.

    The first document of a range also ends the range before it, marked ``guest``, and that of
    the first range ends the last one. So every document is followed by its successor without a
    window over all rows. Only one id per range reaches the driver, and texts move once. Equal
    ids are ordered by the hash of their text; null ids come last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.greatest("doc_id", F.lit(1 - (1 << 63)))
    cuts = docs.agg(F.percentile_approx(-key, [i / ranges for i in range(1, ranges)] or [1.0], 100 * ranges)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64)) if ranges > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def range_of(negative_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, negative_id.to_numpy(), "right"))

    placed = docs.withColumn("range", range_of(-key))
    firsts = placed.select("doc_id", "range").groupBy("range").agg(F.max(key).alias("first")).orderBy("range").collect()
    before = {row.first: firsts[i - 1].range for i, row in enumerate(firsts)}
    if not before:
        return placed.withColumn("guest", F.lit(False))
    own = F.struct("range", F.lit(False).alias("guest"))
    previous = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), key)
    also = F.struct(previous.alias("range"), F.lit(True).alias("guest"))
    return (
        placed.withColumn("place", F.explode(F.when(key.isin(list(before)), F.array(own, also)).otherwise(F.array(own))))
        .drop("range").select("*", "place.range", "place.guest").drop("place")
        .repartitionById(ranges, "range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document, and how like it is to an edited text and to the next one.

    The edited text has the last half of its characters replaced by the first as many of the
    next document, by descending ``doc_id``; after the last comes the first. A null text counts
    as empty. The likeness of two empty texts is 1. ``positions`` tells at which byte of the text
    each hash of its fingerprint begins.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        over = False
        for batch in batches:
            for doc_id, text, guest in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "guest")), strict=True):
                if over:
                    break
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                over = guest
                if len(texts) > 1 and (over or size > BLOCK_BYTES):
                    yield compared(ids, texts)
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        halves = [len(x) // 2 for x in texts[:-1]]
        edited = [(x[: len(x) - n] + y[:n]).encode() for x, y, n in zip(texts, texts[1:], halves, strict=False)]
        own, places = zip(*winnow([x.encode() for x in texts]), strict=True)
        other = [h for h, _ in winnow(edited)]
        columns = [
            pa.array(ids[:-1], pa.int64()), pa.array(map(len, texts[:-1]), pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in edited]), pa.array(map(as_text, own[:-1])), pa.array(map(as_text, other)),
            pa.array(map(likeness, own, other), pa.float64()), pa.array(map(likeness, own, own[1:]), pa.float64()),
            pa.array([p.astype(np.int32) for p in places[:-1]], pa.list_(pa.int32())),
        ]
        return pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, positions array<int>"
    return with_successors(docs.select("doc_id", "text")).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edit of each and with its successor."""
    return compare_with_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
