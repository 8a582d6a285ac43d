"""Personal data in texts: identifiers of known form, and others found by the words around them.

Identifiers of known form (mail and network addresses, payment cards, telephone numbers) are the
seeds. The words around them are patterns; a pattern is trusted once most of the different values
seen in it are identifiers of one kind. Values without known form that stand in a trusted pattern
become identifiers of that kind too, and count as such in the next round. So "tel. 0451 / 20 30 40"
is found once enough numbers in full form have followed "tel.".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestats.llm.text_arrays import blocks
from carestats.session import new_run_dir

KINDS = ("email", "ip", "card", "phone")
#: Share of a pattern's values that must be identifiers of one kind; values that every pattern
#: is charged with besides its own, so that a few seeds alone prove nothing; rounds of growth.
TRUST, CHARGED, ROUNDS = 0.8, 2, 3

# The forms of the seeds. Possessive quantifiers and starts at the first digit or letter of a run
# keep the search linear in texts of any length.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AT_START = re.compile(rf"(?<!{_LOCAL}){EMAIL.pattern}")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Values that may be identifiers: numbers, written-out or unusual mail addresses, IPv6 addresses.
NUMBER = re.compile(r"[0-9](?<!\w[0-9])(?:[ ./-]{0,3}[0-9]){6,18}(?!\w)")
ADDRESS = re.compile(r"(?<!\S)[^\s@]{1,64}?(?: ?[(\[]at[)\]] ?|@)[^\s@]{0,254}\w", re.IGNORECASE)
HOST = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])")
TOKEN = re.compile(r"\w+|[^\w\s]")
#: Characters in which the words around a value are looked for.
AROUND = 60


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others, as in payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (index in ``KINDS``) and end of every identifier of known form, in code points."""
    found = []
    if "@" in text:
        match = EMAIL_AT_START.search(text)
        while match:
            found.append((match.start(), 0, match.end()))
            # What follows a match may be a local part without a fresh start.
            match = EMAIL.match(text, match.end()) or EMAIL_AT_START.search(text, match.end())
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = _digits(match.group())
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def possible_values(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """Start, end and form of other values that may be identifiers; none overlaps a known one."""
    forms = [("number", NUMBER)]
    if "@" in text or re.search(r"[(\[]at[)\]]", text, re.IGNORECASE):
        forms.append(("address", ADDRESS))
    if "::" in text or text.count(":") >= 3:
        forms.append(("host", HOST))
    spans = sorted([(start, end, "") for start, _, end in known] + [(m.start(), m.end(), form) for form, p in forms for m in p.finditer(text)])
    taken = [(start, end) for start, _, end in known]
    free = []
    at = 0
    for start, end, form in spans:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if form and not (at < len(taken) and taken[at][0] < end) and not (free and free[-1][1] > start):
            free.append((start, end, form))
    return free


def value_of(text: str, form: str) -> str:
    """A value without what its writing adds: digits alone, one sign for (at), lower case."""
    if form == "number":
        return f"number {_digits(text)}"
    return f"{form} {re.sub(r' ?[(\[]at[)\]] ?', '@', text.lower())}"


def patterns_around(text: str, start: int, end: int, form: str) -> list[str]:
    """The two words before a value, and the word on either side of it, with the value's form."""
    before = ["^", "^", *TOKEN.findall(text[max(0, start - AROUND) : start].lower())][-2:]
    after = (TOKEN.findall(text[end : end + AROUND].lower()) or ["$"])[0]
    return [f"{before[0]} {before[1]} <{form}>", f"{before[1]} <{form}> {after}"]


_FORM_OF_KIND = ("address", "host", "number", "number")
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_VALUE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])


def scan_texts(docs: DataFrame) -> DataFrame:
    """doc_id, ``known`` spans and all ``values`` with their patterns, one row per document.

    The kind of a value that is not of known form is null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            known_rows, value_rows = [], []
            for text in batch["text"].to_pylist():
                known = known_forms(text or "")
                seen = [(start, end, kind, _FORM_OF_KIND[kind]) for start, kind, end in known]
                seen += [(start, end, None, form) for start, end, form in possible_values(text or "", known)]
                known_rows.append([dict(zip(("start", "kind", "end"), span, strict=True)) for span in known])
                value_rows.append([
                    {"start": start, "end": end, "kind": kind, "value": value_of(text[start:end], form), "patterns": patterns_around(text, start, end, form)}
                    for start, end, kind, form in seen
                ])
            columns = [batch["doc_id"], pa.array(known_rows, pa.list_(_SPAN)), pa.array(value_rows, pa.list_(_VALUE))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "known", "values"])

    schema = (
        f"doc_id {dict(docs.dtypes)['doc_id']}, known array<struct<start: int, kind: int, end: int>>, "
        "values array<struct<start: int, end: int, kind: int, value: string, patterns: array<string>>>"
    )
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def _stored(rows: DataFrame) -> DataFrame:
    path = new_run_dir(rows.sparkSession, "personal-data")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def grow_identifiers(values: DataFrame, trust: float = TRUST, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Identifiers (value, kind, score) and trusted patterns (pattern, kind, score).

    ``values`` has a row per place: value, kind (null if not of known form) and patterns. Each
    round scores the graph of patterns and different values: a pattern by the scores of its
    values, then a value by its best trusted pattern. Values of known form keep the score 1.
    """
    edges = _stored(values.select("value", F.explode("patterns").alias("pattern")).distinct())
    sizes = edges.groupBy("pattern").agg((F.count("*") + CHARGED).alias("n"))
    seeds = _stored(values.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("kind")).withColumn("score", F.lit(1.0)))
    identifiers = seeds
    for _ in range(rounds):
        scored = edges.join(identifiers, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("score"))
        trusted = _stored(scored.join(sizes, "pattern").select("pattern", "kind", (F.col("score") / F.col("n")).alias("score")).where(F.col("score") >= trust))
        reached = edges.join(trusted, "pattern").join(seeds, "value", "left_anti").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
        identifiers = _stored(seeds.union(reached.select("value", "best.kind", "best.score")))
    return identifiers, trusted


def find_personal_data(docs: DataFrame, trust: float = TRUST, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, ``known`` and ``added`` spans (start, kind, end), one row per row of ``docs``.

    Places are code points, ends exclusive; ``kind`` is an index of ``KINDS``. A null text is
    empty, equal rows get equal spans, and added spans overlap no others.
    """
    scanned = _stored(scan_texts(docs).withColumn("row", F.monotonically_increasing_id()))
    values = scanned.select("row", F.inline("values"))
    identifiers, _ = grow_identifiers(values, trust, rounds)
    added = values.where("kind IS NULL").drop("kind").join(identifiers, "value").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added")
    )
    nothing = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return scanned.select("row", "doc_id", "known").join(added, "row", "left").select("doc_id", "known", F.coalesce("added", nothing).alias("added"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's identifiers: counts and hash of those of known form, and the spans of all."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    counts = [F.expr(f"bigint(size(filter(known, s -> s.kind = {kind})))").alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(written_spans(F.col("known")), 256).alias("base_sha256"), written_spans(F.concat("known", "added")).alias("spans")
    )
