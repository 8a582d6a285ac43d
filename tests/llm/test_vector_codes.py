"""Vector codes against plain loops over integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from carestats.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    whole = {i: [math.floor(256 * x) for x in np.array(v, np.float32).tolist()] for i, v, _ in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(parts_) for c in zip(*parts_, strict=True)] if parts_ else entry for entry, parts_ in zip(book, own, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{at:02x}" for _, at in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("remembered", [5, 20_000])
def test_codes_and_codebooks_against_plain_loops(spark, monkeypatch, remembered):
    monkeypatch.setattr(vector_codes, "REMEMBERED", remembered)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(50)] + [(400, [5000.0] * 8, 2), (-3, [0.0] * 8, 3), (-2, [0.0] * 8, 3)]
    odd = [(401, None, 1), (402, [None] * 8, 1), (403, [math.nan] * 8, 1), (404, [math.inf] * 8, 1)]
    other = [(405, [0.5], 1), (-9, [], 7)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd + other], SCHEMA).repartition(4)
    codes, books = vector_codes.compress_vectors(table, parts=4, entries=20)
    want, want_books = plain_codes(rows, 4, 20, vector_codes.ROUNDS)
    got = {r.vec_id: r for r in codes.collect()}
    assert books.tolist() == want_books
    assert {i: (r.code, r.error) for i, r in got.items()} == want | {405: (None, None), -9: (None, None)}
    for label in (1, 2, 3, None):
        ids = [i for i, _, own in rows if own == label]
        assert {got[i].label_error for i in ids} == {sum(want[i][1] for i in ids)}


def test_few_and_huge_vectors(spark):
    table = spark.createDataFrame([(1, [1e38, 0.25, 0.1], None, ""), (1, [1e38, 0.25, 0.1], None, "")], SCHEMA)
    codes, books = vector_codes.compress_vectors(table)
    assert [(r.code, r.error) for r in codes.collect()] == [("00" * 16, 0)] * 2 and books.shape == (16, 2, 1)
    codes, books = vector_codes.compress_vectors(table.where("false"))
    assert codes.count() == 0 and books.size == 0


def test_codes_of_the_given_embeddings(spark, data_root):
    source = f"{data_root}/sf0.001"
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()]
    want, books = plain_codes(rows, 16, 64, 2)
    got = vector_codes.embedding_codes(spark, source).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {vector_codes.codebooks_hash(np.array(books))}
