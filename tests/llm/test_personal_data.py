"""Personal data against plain searches, and identifiers found by the words around them."""

from __future__ import annotations

import hashlib
import random
import re

from carestats.llm import personal_data as personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def holds(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            total = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return sorted((m.start(), i, m.end()) for i, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text) if holds(kind, m.group()))


def test_known_forms_against_plain_searches():
    # Made up for the test: pieces of identifiers in random order.
    rng = random.Random(3)
    pieces = ["a.b", "@", "x-1.org", ".", "_", "%", " ", "-", "+1", "(555)", "4111 1111 1111 1111", "79927398713", "10.0.0.255", "256.1", "é", "+49 151 1234567", "00", "(", "7"]
    for size in [3, 5, 9, 40] * 800:
        text = "".join(rng.choices(pieces, k=size))
        assert personal.known_forms(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("x" * 2_000_000 + "@", "1" * 2_000_000, "1." * 1_000_000, "+1" + "(" * 2_000_000, "a@" * 1_000_000, "1 " * 1_000_000):
        found = personal.known_forms(text)
        assert len(found) == (250_000 if text.startswith("1.") else 0)
        personal.possible_values(text, found)


def test_trusted_words_find_numbers_in_other_forms(spark):
    # Made up for the test: invented numbers, most in full form after "tel", and the same digits elsewhere.
    rng = random.Random(4)
    rows = [f"please ring tel +49 30 {rng.randrange(10**6, 10**7)} tomorrow" for _ in range(30)]
    rows += ["please ring tel 030 / 55 66 77 8 tomorrow", "we counted 030 / 55 66 77 8 birds", "we counted 123 456 789 birds", "ring 0305 and tel nobody", None, "", ""]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(rows)] + [(None, rows[30], "")], "doc_id long, text string, known string").repartition(3)
    got = personal.find_personal_data(docs).collect()
    assert len(got) == len(rows) + 1
    added = {r.doc_id: [(*span,) for span in r.added] for r in got}
    assert {i for i, spans in added.items() if spans} == {30, 31, None}
    assert added[30] == added[None] == [(16, 3, 32)] and rows[30][16:32] == "030 / 55 66 77 8"
    assert personal.find_personal_data(docs.where("false")).count() == 0


def test_spans_of_the_given_documents(spark, data_root):
    source = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    got = personal.document_personal_data(spark, source).collect()
    assert len(got) == len(texts)
    for row in got:
        spans = plain_spans(texts[row.doc_id])
        written = [f"{personal.KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        assert set(written) <= set(row.spans.split(",")) | {""}
