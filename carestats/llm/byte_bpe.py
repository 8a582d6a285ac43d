"""Byte-level BPE encoding and decoding as a reduction over a tree.

A text is encoded in halves, recursively. Where two halves meet, a window around the seam is
encoded again; it grows until it ends at places where any text would be split, which proves
that the tokens outside it stay as they are. Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.text_arrays import add_columns

#: Matches of this pattern are encoded separately; it belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters or tokens that a leaf of the tree has at most.
LEAF = 512
#: A match of the split pattern always ends between these two characters, whatever surrounds them.
CERTAIN_SPLIT = re.compile(r"\S[ \t\n]|[A-Za-z0-9ぁ-ゖァ-ヺ一-鿿][,.;:!?、。，！？：；]")


@dataclass(frozen=True)
class ByteBpe:
    """An encoder for one vocabulary."""

    encoding: tiktoken.Encoding
    pieces: list[bytes]
    sizes: np.ndarray

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; strings of special tokens are ordinary text."""
        if len(text) <= LEAF:
            return np.array(self.encoding.encode_ordinary(text), np.uint32)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]), text, middle)

    def join(self, left: np.ndarray, right: np.ndarray, text: str, middle: int) -> np.ndarray:
        """The ids of ``text`` from those of its parts before and after ``middle``."""
        start, reach = 0, 64
        while reach < 2 * middle:
            if found := [m.start() + 1 for m in CERTAIN_SPLIT.finditer(text, max(0, middle - reach), middle)]:
                start = found[-1]
                break
            reach *= 2
        found = CERTAIN_SPLIT.search(text, middle)
        end = found.start() + 1 if found else len(text)
        before = len(left) - self._count(left[::-1], text[start:middle])
        after = self._count(right, text[middle:end])
        window = np.array(self.encoding.encode_ordinary(text[start:end]), np.uint32)
        return np.concatenate([left[:before], window, right[after:]])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of ``ids`` make up ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self.pieces.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def load_bpe(ranks: bytes) -> ByteBpe:
    """The encoder of a rank file's content: base64 token and rank on each line."""
    by_piece = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    pieces = [b""] * (max(by_piece.values()) + 1)
    for piece, rank in by_piece.items():
        pieces[rank] = piece
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=by_piece, special_tokens={})
    return ByteBpe(encoding, pieces, np.array([len(x) for x in pieces]))


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text`` as little-endian unsigned 32-bit integers.

    A null text has no ids, like an empty one.
    """

    def encode(texts: pa.Array) -> list:
        bpe = load_bpe(ranks)
        return [pa.array([bpe.encode(x or "").astype("<u4").tobytes() for x in texts.to_pylist()], pa.binary())]

    return add_columns(docs, {"token_ids": "binary"}, encode)


def decode_tokens(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ``token_ids`` stand for; null without ids."""

    def decode(ids: pa.Array) -> list:
        bpe = load_bpe(ranks)
        return [pa.array([None if x is None else bpe.decode(np.frombuffer(x, "<u4")) for x in ids.to_pylist()], pa.binary())]

    return add_columns(tokens, {"decoded": "binary"}, decode, "token_ids")


def document_tokens(spark: SparkSession, source_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the text decoded from them.

    The vocabulary is by default that of many languages in the folder ``TOKENIZER_DIR``.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return decode_tokens(encode_texts(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
