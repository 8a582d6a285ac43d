"""Stages of the corpus pipeline on small corpora."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {
    "en": "the people of this old town would often walk through their quiet streets when evening came and nobody thought about what should happen after winter because everything there seemed to last forever",
    "de": "die leute aus dieser alten stadt gingen abends oft durch ihre stillen straßen und niemand dachte daran was nach dem winter geschehen sollte weil dort alles für immer zu bleiben schien",
    "pl": "ludzie z tego starego miasta często chodzili wieczorem po swoich cichych ulicach i nikt nie myślał o tym co powinno się wydarzyć po zimie ponieważ wszystko tam zdawało się trwać wiecznie",
}


def test_texts_in_languages_that_were_not_learnt_go(spark):
    # Made up for the test: words of three languages in random order, and random letters.
    rng = random.Random(4)
    rows = [(lang, " ".join(rng.choices(WORDS[lang].split(), k=size))) for lang in ("en", "de") for size in [4, 30, *[200] * 58]]
    rows += [(None, " ".join(rng.choices(WORDS["pl"].split(), k=200))) for _ in range(5)]
    rows += [(None, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=900))) for _ in range(5)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i for i, (lang, _) in enumerate(rows) if lang}


def test_columns_named_like_results_stay_as_they_are(spark, tmp_path):
    # Made up for the test: "zork" stands for an insult; one text has no letters, another is null.
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS["en"].split(), k=120)) + " zork zork" * (i % 4 == 0) for i in range(120)] + ["?!", None]
    rows = [(i, text, "en", "own", f"of {i}", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string, toxicity string, N_letters int")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known.dtypes == docs.dtypes and sorted(map(tuple, known.collect())) == rows[:120]
    clean = corpus_pipeline.not_toxic(spark, docs, str(tmp_path))
    assert clean.dtypes == docs.dtypes and {tuple(r) for r in clean.collect() if r.text and len(r.text) > 2} == {row for row in rows[:120] if row[0] % 4}


def test_all_stages_on_odd_and_no_documents(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        source = f"{tmp_path}/{name}"
        docs.write.parquet(f"{source}/documents.parquet")
        spark.createDataFrame([(5, 0)], "doc_id long, toxic int").write.parquet(f"{source}/labels.parquet")
        pieces = corpus_pipeline.run(spark, source)
        assert "sequence_id" in pieces.columns and (name == "odd" or pieces.count() == 0)
        kept = corpus_pipeline.one_of_each_group(spark, docs, source)
        assert kept.dtypes == docs.dtypes and kept.where("doc_id IN (7, 8)").count() == (name == "odd")
