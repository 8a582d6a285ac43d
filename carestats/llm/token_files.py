"""Token counts of the documents in flat token files.

Such a file is nothing but ids of a fixed width; a separator ends each document, and no index
says where. Blocks of a file are searched for separators on their own. A running maximum and
sum over the blocks' summaries then tell where a document that crosses blocks began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def token_blocks(spark: SparkSession, path: str, width: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of all token files under ``path``: file, first token, tokens of the file, and bytes.

    Spark's reader of binary files takes up to 2 GB a file, from any store.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content", F.expr(f"length DIV {width}").alias("file_tokens"))
    starts = F.expr(f"sequence(0L, greatest(file_tokens - 1, 0L), {block_tokens}L)")
    part = lambda at: F.struct(at.alias("start"), F.substring("content", (at * width + 1).cast("int"), F.lit(block_tokens * width)).alias("ids"))
    return files.where("file_tokens > 0").select("path", "file_tokens", F.explode(F.transform(starts, part)).alias("block")).select("path", "file_tokens", "block.*")


def find_separators(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """For each block the places in its file where documents end; the file's end may be one too."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for ids, start, total in zip(batch["ids"], batch["start"].to_pylist(), batch["file_tokens"].to_pylist(), strict=True):
                raw = ids.as_buffer()
                own = np.frombuffer(raw, dtype, raw.size // np.dtype(dtype).itemsize)
                found = np.flatnonzero(own == separator) + start
                unended = start + len(own) == total and own[-1] != separator
                ends.append(np.append(found, total) if unended else found)
            yield pa.RecordBatch.from_arrays([batch["path"], batch["start"], pa.array(ends, pa.list_(pa.int64()))], ["path", "start", "ends"])

    return blocks.mapInArrow(find, "path string, start long, ends array<long>")


def count_document_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document of the token files under ``path``, with its tokens apart from the separator.

    Returns file, document (from 0 in its file), start (its first token's place) and n_tokens.
    Two separators in a row enclose an empty document; tokens after the last separator are a
    document too. A last id that is cut short does not count, and an empty file has no documents.
    """
    found = find_separators(token_blocks(spark, path, np.dtype(dtype).itemsize, block_tokens), separator, dtype)
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max(F.array_max("ends") + 1).over(before), F.lit(0)).alias("open_from"),
    )
    return placed.select("file", "documents_before", "open_from", "ends", F.posexplode("ends").alias("nth", "end")).select(
        "file",
        (F.col("documents_before") + F.col("nth")).alias("document"),
        F.expr("if(nth = 0, open_from, ends[nth - 1] + 1)").alias("start"),
        F.expr("end - if(nth = 0, open_from, ends[nth - 1] + 1)").alias("n_tokens"),
    )
