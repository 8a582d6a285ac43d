"""Packing documents into training sequences along a space-filling curve.

Every document's hashed token vector is projected to a few dimensions, and its place on a Hilbert
curve through them is its key. Sorted by ranges of that key, like documents are neighbours, and
sequences are cut from the run of their tokens, so that a sequence holds related text.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestats.llm.text_arrays import add_columns, mixed
from carestats.session import new_run_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
DIMENSIONS, CURVE_BITS = 3, 20
#: Parts of words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_PARTS = 500_000
#: New parts that the tokenizer encodes in one call: it needs far more memory for them than their ids do.
PARTS_AT_ONCE = 4_096
#: What the vocabulary's tokenizer splits texts into, after composing and lower-casing them.
WORD_PARTS = regex.compile(r"\p{L}++|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]++")
#: The same for texts of ASCII and accented Latin letters alone, by a much faster pattern.
LATIN_TEXT = re.compile(r"[\x00-\x7FÀ-ÿ]*")
LATIN_PARTS = re.compile(r"[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\s0-9a-zß-öø-ÿ]+")
#: White space to Python, but characters like others to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def word_parts(text: str) -> list[str]:
    if LATIN_TEXT.fullmatch(text):
        return LATIN_PARTS.findall(text.lower())
    return WORD_PARTS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class WordTokenizer:
    """Ids of a vocabulary that never reaches across parts of words, as bytes of 16-bit integers.

    Each distinct part is encoded once by the tokenizer, many in a call.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.ends_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_part[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith("</w>")]] = True
        self.parts: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")

    def _learn(self, new: list[str]) -> None:
        ids = self._encode(" ".join(new))
        ends = (2 * np.flatnonzero(self.ends_part[ids]) + 2).tolist()
        if len(ends) == len(new):
            data = ids.tobytes()
            self.parts.update(zip(new, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
        else:
            self.parts.update((part, self._encode(part).tobytes()) for part in new)

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.parts) > REMEMBERED_PARTS:
            self.parts.clear()
        split = list(map(word_parts, texts))
        new = list(set().union(*split) - self.parts.keys())
        for start in range(0, len(new), PARTS_AT_ONCE):
            self._learn(new[start : start + PARTS_AT_ONCE])
        return [
            self._encode(text).tobytes() if any(c in text for c in SEPARATORS) else b"".join(map(self.parts.__getitem__, parts))
            for text, parts in zip(texts, split, strict=True)
        ]


@cache
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Where integer points of ``bits`` bits in each column lie on the Hilbert curve."""
    x = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inverts = (x[i] & q) != 0
            swap = np.where(inverts, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverts, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((x[-1] >> level) & 1, turn ^ ((1 << level) - 1), turn)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = (key << 1) | (((column ^ turn) >> level) & 1)
    return key


@cache
def projection(size: int) -> np.ndarray:
    """For each token its hashed direction in the few dimensions."""
    hashes = mixed(np.arange(1, size * DIMENSIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return (hashes.reshape(size, DIMENSIONS).astype(np.float64) / 2.0**63 - 1).astype(np.float32)


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """The curve key of each document: like token frequencies give near keys."""
    table = projection(1 << 16)
    means = np.array([table[own].mean(axis=0) for own in ids]).reshape(-1, DIMENSIONS)
    spread = means * 6 / (1 + np.abs(means * 6))
    return hilbert_keys(((spread + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS)


def tokenize_for_packing(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``ids``, 16-bit token ids and the end of document, and their ``curve_key``."""
    end = np.array([END_OF_DOCUMENT], "<u2").tobytes()

    def tokenize(texts: pa.Array) -> list:
        ids = [own + end for own in word_tokenizer(vocabulary).encode([x or "" for x in texts.to_pylist()])]
        return [pa.array(ids, pa.binary()), curve_keys([np.frombuffer(x, "<u2") for x in ids])]

    return add_columns(docs, {"ids": "binary", "curve_key": "long"}, tokenize)


def pack_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut one partition's documents, in their order, into sequences.

    What is left at the end is cut at powers of two, so that no sequence needs padding.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    sequence = TaskContext.get().partitionId() << 32
    waiting: list[tuple[int | None, int, np.ndarray, int]] = []
    total = 0
    pieces: list[tuple] = []

    def cut(size: int) -> None:
        nonlocal sequence, waiting
        offset = done = 0
        while offset < size:
            doc_id, start, ids, doc_tokens = waiting[done]
            own = ids[: size - offset]
            pieces.append((doc_id, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), doc_tokens, sequence, offset))
            offset += len(own)
            if len(own) == len(ids):
                done += 1
            else:
                waiting[done] = doc_id, start + len(own), ids[len(own) :], doc_tokens
        waiting = waiting[done:]
        sequence += 1

    def made() -> pa.RecordBatch:
        columns = [pa.array(column, pa.int64()) for column in zip(*pieces, strict=True)] or [pa.array([], pa.int64())] * len(names)
        pieces.clear()
        return pa.RecordBatch.from_arrays(columns, names)

    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
            own = np.frombuffer(ids.as_buffer(), "<u2")
            waiting.append((doc_id, 0, own, len(own)))
            total += len(own)
            while total >= SEQUENCE_TOKENS:
                cut(SEQUENCE_TOKENS)
                total -= SEQUENCE_TOKENS
        yield made()
    for bit in reversed(range(SEQUENCE_TOKENS.bit_length())):
        if total >> bit & 1:
            cut(1 << bit)
    yield made()


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pieces of all documents in sequences of ``SEQUENCE_TOKENS`` tokens, neighbours on the curve together.

    A null text counts as empty: its document is one end-of-document token. Documents with equal
    keys, such as copies, are spread over ranges by the hash of their id. Token ids are written to
    the shared folder once, so that finding the ranges does not tokenize again.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing")
    tokenize_for_packing(docs.select("doc_id", "text"), vocabulary).drop("text").write.parquet(path)
    order = ["curve_key", F.xxhash64("doc_id"), F.xxhash64("ids")]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        spark.read.parquet(path).repartitionByRange(partitions, *order[:2]).sortWithinPartitions(*order).select("doc_id", "ids")
        .mapInArrow(pack_sorted, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    )


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's content, by default that of ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary())
