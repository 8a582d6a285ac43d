"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` are applied in order. Each works on all documents that the one before it kept; its
result is written to the shared folder and read again. All stages but the last keep the columns
of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.languages import UNKNOWN, foreign_phrase_rate, identify_languages, learn_languages
from carestats.llm.near_documents import near_duplicates, text_key
from carestats.llm.packing import pack_documents, read_vocabulary
from carestats.llm.toxicity import learn_toxicity, score_toxicity
from carestats.session import new_run_dir


def _set_aside(docs: DataFrame, added: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with any columns named like the ``added`` ones renamed, and how to name them back."""
    renamed = {f"{name}{'_' * (1 + max(map(len, docs.columns)))}": name for name in docs.columns if name.lower() in added}
    return docs.withColumnsRenamed({name: other for other, name in renamed.items()}), renamed


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in one of the languages learnt from the labelled ones.

    Null texts, texts without letters and texts in other languages go. The fewer letters a text
    has, the more its phrases vary by chance, so the limit is wider for short ones.
    """
    parsers = learn_languages(docs)
    limit = foreign_phrase_rate(docs, parsers)
    own, renamed = _set_aside(docs, ["language", "language_score", "phrase_rate", "n_letters"])
    found = identify_languages(own, parsers)
    kept = found.where((found.language != UNKNOWN) & (found.phrase_rate <= limit + F.sqrt(limit / found.n_letters)))
    return kept.select(own.columns).withColumnsRenamed(renamed)


def not_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity stays below one half, as learnt from the labelled ones."""
    weights = learn_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    own, renamed = _set_aside(docs, ["toxicity"])
    return score_toxicity(own, weights).where("toxicity < 0.5").select(own.columns).withColumnsRenamed(renamed)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows once."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", text_key().alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "key"]).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, like documents together."""
    return pack_documents(docs, read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus-pipeline")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
