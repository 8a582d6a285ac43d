from __future__ import annotations

import os
import pathlib

import pytest

# Spark's Python workers import the package too.
ROOT = str(pathlib.Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

# Made up for these tests: nulls, empty and blank texts, copies, and columns with names that operators add.
ODD_ROWS = [
    (1, None, "en", 5.0), (2, "", "en", None), (3, "   ", None, 1.0), (4, "?!", "en", 1.0), (5, "one two", "en", 1.0),
    (6, "one two", "en", 1.0), (7, "the cat sat on the mat and then it slept all day long " * 30, "en", 1.0),
    (8, "the cat sat on the mat and then it slept all day long " * 30, "en", 1.0), (8, "the cat sat on the mat and then it slept all day long " * 30, "en", 1.0),
    (None, "die katze schläft 日本語 é \x1c z", "de", 1.0), (9, "x" * 50_000, None, 1.0), (10, " y" * 40_000, None, 1.0),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, lang string, toxicity double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
