"""Operators that look at one text at a time, against the libraries or plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa

from carestats.llm import byte_bpe, fingerprints, languages, licenses, main_text, packing, toxicity
from carestats.llm.text_arrays import span_hashes


def test_tree_encoding_equals_the_tokenizer_and_decodes_to_the_text(odd_docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    plain = byte_bpe.load_bpe(ranks).encoding
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs, ranks), ranks).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0


def test_tree_encoding_of_texts_with_few_certain_splits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        bpe = byte_bpe.load_bpe(file.read())
    rng = random.Random(8)
    for signs in ("ab' ", "a \n\t\x1c\x85\u3000", "中文字、。 ", "é1½²_-'sre ,.", "'ll've're ", "😀e\u0301.a ", "0123456789,"):
        for size in (513, 1_500, 5_000):
            text = "".join(rng.choices(signs, k=size))
            ids = bpe.encode(text)
            assert ids.tolist() == bpe.encoding.encode_ordinary(text), (signs, size)
            assert bpe.decode(ids) == text.encode()


def test_winnowing_keeps_the_rightmost_smallest_hash_of_each_window():
    found = dict(zip(("none", "short", "long"), fingerprints.winnow([b"", b"ab", b"abcab" * 60]), strict=True))
    assert len(found["none"][0]) == 0 and found["short"][1].tolist() == [0]
    gaps = np.diff(found["long"][1])
    assert (gaps > 0).all() and gaps.max() <= fingerprints.WINDOW


def kept_by_hand(text: bytes) -> dict[int, int]:
    """Position and hash of the rightmost smallest gram of every window."""
    grams = [text[i : i + fingerprints.GRAM] for i in range(max(1, len(text) - fingerprints.GRAM + 1))] if text else []
    flat = np.frombuffer(b"".join(grams), np.uint8)
    ends = np.cumsum([len(g) for g in grams], dtype=np.int64)
    hashes = (span_hashes(flat, ends - [len(g) for g in grams], ends) >> np.uint64(32)).tolist() if grams else []
    kept = {}
    for start in range(max(1, len(hashes) - fingerprints.WINDOW + 1) if hashes else 0):
        window = range(start, min(start + fingerprints.WINDOW, len(hashes)))
        at = min(window, key=lambda i: (hashes[i], -i))
        kept[at] = hashes[at]
    return kept


def test_fingerprints_against_every_window(spark):
    rng = random.Random(2)
    texts = ["", "é", "short", "x" * 300] + ["".join(rng.choices("abé ", k=size)) for size in (23, 24, 25, 54, 55, 56, 700, 3_000)]
    texts += [texts[-1][:1_900] + texts[-2], texts[-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [kept_by_hand(text.encode()) for text in texts]
    for row in fingerprints.fingerprint_texts(docs).collect():
        assert dict(zip(row.positions, row.hashes, strict=True)) == kept[row.doc_id]
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for row in fingerprints.compare_with_edits(docs).collect():
        own, text, following = kept[row.doc_id], texts[row.doc_id], texts[row.doc_id - 1]
        half = len(text) // 2
        edited = kept_by_hand((text[: len(text) - half] + following[:half]).encode())
        assert row.positions == sorted(own) and row.fingerprint == "".join(f"{own[at]:08x}" for at in sorted(own))
        assert row.near_edited == alike(set(own.values()), set(edited.values()))
        assert row.near_next == alike(set(own.values()), set(kept[row.doc_id - 1].values()))


def test_edited_texts_take_their_end_from_the_next_document(spark):
    texts = {i: chr(96 + i) * i * 3 for i in range(1, 8)} | {8: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for own, following in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[own]) // 2
        edited = texts[own][: len(texts[own]) - half] + texts[following][:half]
        assert got[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compare_with_edits(docs.where("false")).count() == 0


def test_fingerprints_of_odd_documents(odd_docs):
    got = fingerprints.compare_with_edits(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == sorted((r.doc_id or 0, len(r.text or "")) for r in odd_docs.collect())
    # The document without an id is the last one; the one with the largest id follows it.
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    half = len(texts[None]) // 2
    edited = texts[None][: len(texts[None]) - half] + texts[10][:half]
    assert [r.edited_sha256 for r in got if r.doc_id is None] == [hashlib.sha256(edited.encode()).hexdigest()]


def test_a_text_without_letters_has_no_language(spark, odd_docs, no_docs):
    parsers = languages.build_parsers({"en": ["the cat sat on the mat and slept all day"], "de": ["die katze schläft den ganzen tag auf der matte"]})
    got = {r.text: r.language for r in languages.identify_languages(odd_docs, parsers).collect()}
    assert got[None] == got[""] == got["?!"] == got["   "] == "und"
    assert got["die katze schläft 日本語 é \x1c z"] == "de" and got["the cat sat on the mat and then it slept all day long " * 30] == "en"
    signs = spark.createDataFrame([("—" * 22,), ("😀" * 40,), ("12,50 € " * 16,), ("— " * 500 + "katze",)], "text string")
    assert [r.language for r in languages.identify_languages(signs, parsers).collect()] == ["und", "und", "und", "de"]
    nothing = languages.identify_languages(odd_docs, languages.learn_languages(no_docs))
    assert {r.language for r in nothing.collect()} == {"und"}


def test_phrases_are_the_longest_substrings_of_the_sample():
    sample, text = "abcabxabcd", "abcdxabcabq"
    parsers = languages.build_parsers({"x": [sample]})
    phrases, at = 0, 0
    while at < len(text):
        size = max([n for n in range(1, len(text) - at + 1) if text[at : at + n] in sample], default=1)
        phrases, at = phrases + 1, at + size
    assert languages.phrase_counts(pa.array([text]), parsers)[0][0, 0] == phrases


def test_toxicity_learns_a_word_and_replaces_its_column(spark, odd_docs, no_docs):
    # Made up for the test: "zork" stands for an insult.
    rows = [(i, f"word{i % 7} other text" + " zork" * (i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn_toxicity(made.drop("toxic"), made.select("doc_id", "toxic"))
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in toxicity.score_toxicity(made, weights).collect())
    scored = toxicity.score_toxicity(odd_docs, weights)
    assert scored.columns == ["doc_id", "text", "lang", "toxicity"] and scored.where("toxicity IS NULL").count() == 0
    assert toxicity.learn_toxicity(no_docs, made.select("doc_id", "toxic")).bias == 0.0


def test_license_phrases_against_a_plain_search(spark, odd_docs):
    texts = ["CC-BY, cc\nby!", "General public\n\nlicense " + "w " * 23 + "all rights reserved", "cc xby", None, "é all RIGHTS reserved",
             "x " * 200 + "Released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        want = {(i, p) for p in licenses.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
        assert {(x.place, x.phrase) for x in row.places} == want and row.n_words == len(words)
        assert (row.labels == ["mit"]) == (row.doc_id == 5)
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()


def test_words_of_a_notice_must_stand_together(spark):
    # Made up for the test: the words of notices far apart, in other order, and in stretches of different length.
    rng = random.Random(9)
    notices = [notice.split() for notice in licenses.NOTICES]
    texts = ["The MIT lab released a note; the driving license was found under a chair."]
    for _ in range(300):
        own = rng.choice(notices)
        words = [w for word in rng.sample(own, len(own)) for w in [*rng.choices(["so", "the", "we"], k=rng.choice([0, 0, 0, 1, 2])), word]]
        texts.append(" ".join(["word"] * rng.randrange(60) + words[: rng.randrange(1, len(words) + 1)]))
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        want = set()
        for template, label in licenses.NOTICES.items():
            own = set(template.split())
            size = math.ceil(len(own) / licenses.CONTAINMENT)
            if any(len(own & set(words[at : at + size])) >= licenses.needed_words(template, licenses.CONTAINMENT) for at in range(len(words))):
                want.add(label)
        want |= {label for phrase, label in licenses.PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}
        assert set(got[i]) == want, text


def test_the_main_text_leaves_out_what_surrounds_the_article():
    prose = "Plain words of an article &amp; more of them follow here. " * 5
    page = (
        "<title>t</title><script>if (a < b) '</p>'</script><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        f"<article><h1>Head</h1><p>{prose}<p>End.<aside>See also</aside><div class='comments'><p>{prose}</div></article><footer>Imprint</footer>"
    )
    assert main_text.main_text(page) == " ".join(("Head " + prose.replace("&amp;", "&") + "End.").split())
    assert main_text.main_text(page.replace("article", "div")).startswith("Head Plain words")
    assert main_text.main_text("") == main_text.main_text("<p") == ""


def test_names_of_what_surrounds_the_article_do_not_hide_it():
    prose = "Plain words of a long article follow one another here. " * 8
    text = " ".join(prose.split())
    article = f"<article><p>{prose}</article>"
    for page in (
        f"<body class='single-post has-sidebar'>{article}</body>", f"<body class='widget'><p>{prose}</body>", f"<div class='layout sidebar-right'><div class='social'>{article}</div></div>",
        f"<article class='post category-social'><p>{prose}</article>", f"<form id='page-widget'><div class='content'><p>{prose}</div></form>", f"<div class='widget'><p>{prose}</div>",
        f"{article}<div class='related'><article class='card'><p>Another tale of few words</article></div>",
        f"<div class='post'><p>{prose}</div><div id='comments'><article class='comment'><p>{prose * 2}</article></div>",
    ):
        assert main_text.main_text(page) == text, page


def test_text_outside_the_marked_article_is_judged_too():
    prose = "Plain words of a long article follow one another here. " * 8
    text = " ".join(prose.split())
    assert main_text.main_text(f"<h1>The head of it</h1><p>{prose}<div class='content'><p>{prose * 2}</div>") == f"The head of it {text} {text} {text}"
    cards = "<article><a href='/a'>Another tale</a></article><article><a href='/b'>One more tale</a></article>"
    assert main_text.main_text(f"<main><h1>The head of it</h1><p>{prose}<p>{prose}{cards}</main>") == f"The head of it {text} {text}"


def test_short_paragraphs_of_an_unmarked_page_are_main_text():
    lines = ["The visit", "Are you there?", "No.", "Then who is it that answers me from behind the door?", "Nobody.", "First the bread", "then the salt", "And so they went home and never spoke of it again."]
    links = "".join(f"<li><a href='/{i}'>{'Some other page ' * i}</a></li>" for i in range(1, 5))
    page = f"<ul>{links}</ul><h1>{lines[0]}</h1>" + "".join(f"<p>{line}</p>" for line in lines[1:5]) + "".join(f"<li>{line}</li>" for line in lines[5:7]) + f"<p>{lines[7]}</p>"
    assert main_text.main_text(page) == main_text.main_text(f"{page}<ul>{links}</ul>") == " ".join(lines)


def test_nothing_of_a_marked_article_is_lost():
    prose = "Plain words of a long article follow one another here. " * 8
    text = " ".join(prose.split())
    sources = "".join(f"<li><a href='/{i}'>Source number {i}</a></li>" for i in range(3))
    page = (
        "<nav><svg class=i /><a href='/'>Home</a></nav><article><h2><a href='/x'>A linked headline</a></h2><p><a href='/r'>Read the report first.</a>"
        f"<p>{prose}<svg/><ul>{sources}</ul><p><a href='/r'>See the full report</a></article><button>Send"
    )
    assert main_text.main_text(page) == f"A linked headline Read the report first. {text} Source number 0 Source number 1 Source number 2 See the full report"
    assert main_text.main_text(f"<article><svg><text>drawn</text></svg><p>{prose}<select><option>one</select></article>") == text


def test_notices_and_adverts_named_in_one_word_go(spark):
    prose = "Plain words of a long article follow one another here. " * 8
    for name in ("cookiebanner", "adbox", "adsbygoogle", "ShareButtons", "footerlinks"):
        assert main_text.main_text(f"<div class='post'><p>{prose}<div class='{name}'><p>These words are no part of it at all</div></div>") == " ".join(prose.split()), name
    assert main_text.name_parts("address") == {"address"} and main_text.name_parts("has-sidebar") == set()
    pages = spark.createDataFrame([(1, None, "own"), (2, "", "own"), (3, f"<p>{prose}", "own")], "page_id long, html string, text string")
    assert [len(r.text) for r in main_text.extract_main_text(pages).orderBy("page_id").collect()] == [0, 0, len(prose.strip())]
    assert main_text.extract_main_text(pages.where("false")).count() == 0


def test_new_words_reach_the_tokenizer_in_groups(monkeypatch):
    own = packing.WordTokenizer(packing.read_vocabulary())
    texts = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(n)) for n in (5, 300)]
    want = own.encode(texts)
    own.parts.clear()
    sizes, learn = [], own._learn
    monkeypatch.setattr(packing, "PARTS_AT_ONCE", 64)
    monkeypatch.setattr(own, "_learn", lambda new: (sizes.append(len(new)), learn(new)))
    assert own.encode(texts) == want and max(sizes) == 64 and sum(sizes) == 300
