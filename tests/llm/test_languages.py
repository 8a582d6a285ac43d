"""Language identification: what its limits rest on."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

from carestats.llm import languages


def test_the_limit_for_foreign_texts_rests_on_all_labelled_texts(spark):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(400)]
    # Words made up for the test; the texts grow stranger towards their ends.
    texts = [" ".join([*rng.choice(words[:50], 250), *rng.choice(words, i)]) for i in range(300)]
    docs = spark.createDataFrame([(i, text, "aa") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    parsers = languages.learn_languages(docs)
    learnt = {row.doc_id for row in languages.sample_documents(docs, languages.SAMPLE_DOCUMENTS, languages.SAMPLE_CHARS).collect()}
    counts, length = languages.phrase_counts(pa.array([text for i, text in enumerate(texts) if i not in learnt]), parsers)
    want = languages.FOREIGN_FACTOR * np.quantile(counts[0] / length, 0.9, method="inverted_cdf")
    assert len(learnt) == languages.SAMPLE_DOCUMENTS and want < 1
    assert np.isclose(languages.foreign_phrase_rate(docs, parsers), want)


def test_parsers_take_little_memory():
    rng = np.random.default_rng(3)
    sample = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzéèàùçôêîäöüß "), 20_000))  # made up for the test
    parsers = languages.build_parsers({"x": [sample]})
    assert len(pickle.dumps(parsers)) < 50 * len(sample)
    counts, _ = languages.phrase_counts(pa.array([sample[5_000:5_100]]), parsers)
    assert counts[0, 0] == 1
