"""Operators that bring documents together, against brute force."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from carestats.llm import near_documents, near_vectors, packing, token_files


@pytest.mark.parametrize("block", [3, 256])
def test_links_of_near_documents_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    rng = random.Random(5)
    texts = []
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        for edits in (0, 0, 1, 1, 2, 3, 6):
            own = base.copy()
            for _ in range(edits):
                own[rng.randrange(120)] = "edit"
            texts.append(" ".join(own))
    texts += [None, "", "", "few words", "Few words", "!!", "!!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if t else set() for t in texts for w in [((t or "").lower().split())]]
    near = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    links = [sum(i != j and near(a, b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in near_documents.near_duplicates(docs, recall=0.99999).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert all(got[i].kept == (got[i].group_id == i) for i in got)


def test_odd_documents_join(odd_docs, no_docs):
    got = near_documents.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count() and {r.n_links for r in got if r.doc_id == 8} == {2}
    assert near_documents.near_duplicates(no_docs).count() == 0


def test_near_copies_without_an_id_are_found(spark):
    copies = {name: [" ".join([*(f"{name}{i}" for i in range(100)), end]) for end in ("one", "two")] for name in "ab"}
    docs = spark.createDataFrame([(1, copies["a"][0]), (None, copies["a"][1]), (None, copies["b"][0]), (None, copies["b"][1])], "doc_id long, text string")
    got = near_documents.near_duplicates(docs).collect()
    assert [r.n_links for r in got] == [1] * 4
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in got if r.kept) == [(0, 0), (1, 1)]


def test_links_of_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((20, 32)), 6, axis=0) + 0.2 * rng.standard_normal((120, 32))
    x[5] = x[4]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(200, None, 1), (201, [0.0] * 32, 1), (202, [float("nan")] * 32, 1), (203, rows[0][1], None), (204, [None, 1.0], 0)]
    got = {r.vec_id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= near_vectors.SIMILARITY) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    assert [got[i].n_links for i in range(120)] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in odd)


def test_every_token_is_packed_once(odd_docs, no_docs):
    vocabulary = packing.read_vocabulary()
    tokenizer = packing.word_tokenizer(vocabulary).tokenizer
    pieces = packing.pack_documents(odd_docs.dropDuplicates(["doc_id"]), vocabulary).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for row in odd_docs.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        at = 0
        for piece in sorted(by_doc[row.doc_id], key=lambda p: p.start):
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for own in by_sequence.values():
        size = sum(p.length for p in own)
        assert size & (size - 1) == 0 and size <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_docs, vocabulary).count() == 0


def test_documents_across_blocks_of_token_files(spark, tmp_path):
    ids = np.random.default_rng(1).integers(0, 9, 997).astype("<u2")
    ids.tofile(tmp_path / "a.bin")
    (tmp_path / "empty.bin").touch()
    got = token_files.count_document_tokens(spark, str(tmp_path), 2, block_tokens=7).orderBy("document").collect()
    ends = [*np.flatnonzero(ids == 2).tolist(), *([len(ids)] if ids[-1] != 2 else [])]
    assert [(r.start, r.n_tokens) for r in got] == [(a, b - a) for a, b in zip([0, *(e + 1 for e in ends)], ends, strict=False)]
