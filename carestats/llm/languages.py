"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of a labelled sample. A text is cut
greedily into the longest phrases that the sample contains: the fewer phrases per letter, the
closer text and sample are, and the language that needs fewest wins.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestats.llm.text_arrays import IN_WORD, LOWER, add_columns, flat_bytes
from carestats.llm.toxicity import held_out

UNKNOWN = "und"
#: The training sample: documents per language, and characters that each gives at most.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 40, 1_000
#: A text is foreign if it needs this many times the phrases that nine of ten labelled ones do with.
FOREIGN_FACTOR = 2.2
#: Texts are parsed in pieces of this many bytes, so that many advance side by side.
PIECE = 256
#: Codes of the automata: word gap, any byte beyond the sample's, then the sample's bytes.
GAP, OTHER = 0, 1


@dataclass(frozen=True)
class PhraseParsers:
    """One parser per language over shared byte codes.

    A state is where its row begins in ``table``. Rows lie in each other's gaps: the entry at state + code
    is the next state if ``owner`` there is the state. Otherwise a new phrase begins, and ``restart`` has
    the next state by language and code.
    """

    languages: list[str]
    codes: np.ndarray
    owner: np.ndarray
    table: np.ndarray
    restart: np.ndarray
    roots: np.ndarray


def suffix_automaton(codes: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``codes``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in codes.tolist():
        new, p = len(steps), last
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] != length[p] + 1:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return steps


def place_rows(rows: list[dict[int, int]], width: int) -> np.ndarray:
    """Where each row begins in one array, so that no two begin at the same place or share an entry."""
    by_size = defaultdict(list)
    for i, row in enumerate(rows):
        by_size[len(row)].append(i)
    places = np.zeros(len(rows), np.int64)
    begun, taken = bytearray(width), bytearray(2 * width)
    for size in sorted(by_size, reverse=True):
        at = 0
        for i in by_size[size]:
            while begun[at] or any([taken[at + c] for c in rows[i]]):
                at += 1
                if at == len(begun):
                    begun.extend(bytes(at))
                    taken.extend(bytes(at))
            begun[at] = 1
            for c in rows[i]:
                taken[at + c] = 1
            places[i] = at
    return places


def _coded(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes of all texts with runs of other characters as one gap, and where each text begins."""
    flat, bounds = flat_bytes(texts)
    inside = IN_WORD[flat] & ((flat < 48) | (flat > 57))
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    before = np.zeros(len(kept) + 1, np.int32)
    np.cumsum(kept, out=before[1:])
    return np.where(inside, codes[flat], GAP).astype(np.uint8)[kept], before[bounds].astype(np.int64)


def build_parsers(samples: dict[str, list[str]]) -> PhraseParsers:
    """Parsers for the languages of ``samples``, each learnt from its texts."""
    languages = sorted(samples)
    found = np.unique(np.frombuffer("".join(t for own in samples.values() for t in own).encode(), np.uint8))
    found = np.unique(LOWER[found[IN_WORD[found] & ((found < 48) | (found > 57))]])
    codes = np.full(256, OTHER, np.uint8)
    codes[found] = np.arange(len(found)) + OTHER + 1
    codes = codes[LOWER]
    width = len(found) + OTHER + 1
    owners, tables, roots, start = [], [], [], 0
    restart = np.zeros((len(languages), width), np.int32)
    for language, again in zip(languages, restart, strict=True):
        coded, _ = _coded(pa.array([" ".join(samples[language])]), codes)
        first, *others = suffix_automaton(coded)
        # Every step from the root begins a phrase, so its own row stays empty.
        rows = [{}, *others]
        places = place_rows(rows, width) + start
        owner, table = np.full((2, int(places.max()) - start + width), -1, np.int32)
        for place, row in zip(places.tolist(), rows, strict=True):
            for c, to in row.items():
                owner[place - start + c], table[place - start + c] = place, places[to]
        again[:] = places[0]
        again[list(first)] = places[list(first.values())]
        owners.append(owner)
        tables.append(table)
        roots.append(places[0])
        start += len(table)
    owner, table = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (owners, tables))
    return PhraseParsers(languages, codes, owner, table, restart, np.array(roots, np.int32))


def phrase_counts(texts: pa.Array, parsers: PhraseParsers) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language (a row per language), and its coded length."""
    coded, bounds = _coded(texts, parsers.codes)
    length = np.diff(bounds)
    pieces = -(-length // PIECE)
    text = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = bounds[text] + nth * PIECE
    size = np.minimum(PIECE, bounds[text + 1] - start)
    order = np.argsort(-size, kind="stable")
    text, start, size = text[order], start[order], size[order]
    counts = np.zeros((len(parsers.languages), len(text)), np.int32)
    state = np.repeat(parsers.roots[:, None], len(text), axis=1)
    open_pieces = np.searchsorted(-size, -np.arange(PIECE), "left")
    for step, n in enumerate(open_pieces):
        if not n:
            break
        code = coded[start[:n] + step]
        at = state[:, :n] + code
        goes_on = parsers.owner[at] == state[:, :n]
        counts[:, :n] += ~goes_on
        state[:, :n] = np.where(goes_on, parsers.table[at], parsers.restart[:, code])
    totals = np.zeros((len(parsers.languages), len(texts)))
    for own, count in zip(totals, counts, strict=True):
        own += np.bincount(text, count, len(texts))
    return totals, length


def labelled(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL AND lang != 'und'")


def sample_documents(docs: DataFrame, documents: int, chars: int) -> DataFrame:
    """``doc_id`` and ``lang`` of up to ``documents`` documents of each language, chosen by ids and lengths alone."""
    return (
        labelled(docs).select("doc_id", "lang", (F.length("text") < chars).alias("short"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy("short", F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("nth") <= documents).select("doc_id", "lang").distinct()
    )


def labelled_texts(docs: DataFrame, documents: int, chars: int) -> dict[str, list[str]]:
    """For each language up to ``documents`` texts, ``chars`` of each.

    Rows without language, text or id are left out. Where in each text the characters begin is
    decided on id and length alone, so that a header which many texts share is not taken for
    their language.
    """
    first = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    sample = (
        docs.select("doc_id", "lang", F.substring("text", first, F.lit(chars)).alias("text")).where("text IS NOT NULL")
        .join(F.broadcast(sample_documents(docs, documents, chars)), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min("text").alias("text")).collect()
    )
    texts = defaultdict(list)
    for row in sorted(sample):
        texts[row.lang].append(row.text)
    return texts


def learn_languages(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> PhraseParsers:
    """Parsers from a labelled sample: for each language up to ``documents`` texts, ``chars`` of each.

    The sample's size does not depend on the corpus.
    """
    return build_parsers(labelled_texts(docs, documents, chars))


def foreign_phrase_rate(docs: DataFrame, parsers: PhraseParsers) -> float:
    """The phrase rate above which a long text is in none of the languages of ``learn_languages(docs)``.

    It follows from the whole texts of all labelled documents that the parsers did not learn from,
    in the language that needs most phrases. Without such texts it is 1, which no text exceeds.
    """
    learnt = F.broadcast(sample_documents(docs, SAMPLE_DOCUMENTS, SAMPLE_CHARS))  # a few for each language
    others = labelled(docs).select("doc_id", "lang", "text").join(learnt, ["doc_id", "lang"], "left_anti")
    rates = identify_languages(others, parsers).where("n_letters > 0").groupBy("lang").agg(F.percentile_approx("phrase_rate", 0.9).alias("rate"))
    highest = rates.agg(F.max("rate")).first()[0]
    return 1.0 if highest is None else min(1.0, FOREIGN_FACTOR * highest)


def identify_languages(docs: DataFrame, parsers: PhraseParsers) -> DataFrame:
    """All columns of ``docs`` and ``language``, ``language_score``, ``phrase_rate`` and ``n_letters`` of the whole text.

    ``language`` is ``und`` for a null text, one without letters, or if no language was learnt;
    equal counts go to the first language by name. The score is the runner-up's share of the
    phrases of both, one half where they tie. ``phrase_rate`` is phrases per letter or gap,
    and ``n_letters`` how many of these there are, in bytes.
    Columns of ``docs`` with these names are replaced.
    """
    names = np.array([*parsers.languages, UNKNOWN], object)

    def identify(texts: pa.Array) -> list:
        counts, length = phrase_counts(texts, parsers)
        blank = (length == 0) | (len(parsers.languages) == 0)
        for i in np.flatnonzero(~blank):
            blank[i] = not any(map(str.isalpha, texts[int(i)].as_py()))
        ranked = np.sort(np.vstack([counts, counts[-1:]]) if len(counts) else np.zeros((2, len(texts))), axis=0)
        least, second = np.where(blank, 0.0, ranked[:2])
        best = np.where(blank, len(names) - 1, counts.argmin(axis=0) if len(counts) else 0)
        return [pa.array(names[best], pa.string()), second / np.maximum(1, second + least), least / np.maximum(1, length), length]

    return add_columns(docs, {"language": "string", "language_score": "double", "phrase_rate": "double", "n_letters": "long"}, identify)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"), "phrase_rate")
