"""Expressions that turn raw extract text into typed values.

All of them are built-in Spark expressions, so typing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^-?[0-9]+([.,][0-9]+)?$"
_DIGITS = r"^[0-9]+$"


def clean_text(c: Column) -> Column:
    """Trim spaces; empty text becomes null."""
    t = F.trim(c)
    return F.when(t != "", t)


def canonical(c: Column, vocabulary: Iterable[str]) -> Column:
    """Map text to its vocabulary spelling, ignoring case and accents.

    The value is trimmed; when it equals a vocabulary value under the accent-
    and case-insensitive ICU collation (which also equates decomposed and
    composed accents) it becomes that value, otherwise it stays as the trimmed
    text. Empty text becomes null. Everything stays inside code generation.
    """
    vocabulary = list(vocabulary)
    text = clean_text(c)
    # Most values are already spelled canonically: a plain comparison settles
    # them before the (costlier) collation comparisons.
    out = F.when(text.isin(*vocabulary), text)
    folded = F.collate(text, "UNICODE_CI_AI")
    for value in vocabulary:
        out = out.when(folded == F.lit(value), F.lit(value))
    return out.otherwise(text)


def _parts(pattern: str) -> list[str]:
    return re.findall(r"y+|M+|d+|[^yMd]+", pattern)


def _fixed_width(pattern: str) -> bool:
    """Whether year, month and day each stand at one place in all dates written in ``pattern``."""
    return sorted(p for p in _parts(pattern) if re.search("[A-Za-z']", p)) == ["MM", "dd", "yyyy"]


def _rearranged(text: Column, pattern: str, wanted: str) -> Column:
    """Dates written in ``pattern`` with their digits in the order of ``wanted``, both of fixed width."""
    return F.concat(*[
        text.substr(pattern.index(p) + 1, len(p)) if p in ("yyyy", "MM", "dd") else F.lit(p) for p in _parts(wanted)
    ])


def parse_date(c: Column, pattern: str, regex: str) -> Column:
    """Parse trimmed text as a date in ``pattern``; anything else is null.

    ``regex`` fixes the accepted shape (digit counts, separators); the parser
    then rejects dates that do not exist (month 13, 29 February of a common
    year). Dates of fixed width are cast, which is several times faster than
    parsing by a pattern.
    """
    t = F.trim(c)
    if _fixed_width(pattern):
        return F.when((F.length(t) == len(pattern)) & t.rlike(regex), _rearranged(t, pattern, "yyyy-MM-dd").try_cast("date"))
    return F.when(t.rlike(regex), F.to_date(F.try_to_timestamp(t, F.lit(pattern))))


def rewrite_date(c: Column, pattern: str, wanted: str) -> Column:
    """Dates written in ``pattern`` as text in the pattern ``wanted``; anything else is null."""
    parsed = parse_date(c, pattern, pattern_shape(pattern))
    if _fixed_width(pattern) and _fixed_width(wanted):
        return F.when(parsed.isNotNull(), _rearranged(F.trim(c), pattern, wanted))
    return F.date_format(parsed, wanted)


def pattern_shape(pattern: str) -> str:
    """The regular expression of dates written in ``pattern``: as many digits as it has letters,
    or one or two for a single letter."""
    return "^" + "".join(
        re.escape(p) if p[0] not in "yMd" else "[0-9]{1,2}" if len(p) == 1 else f"[0-9]{{{len(p)}}}" for p in _parts(pattern)
    ) + "$"


def parse_decimal(c: Column) -> Column:
    """Optional minus, digits and an optional ',' or '.' decimal part, as a double."""
    t = F.trim(c)
    return F.when(t.rlike(_DECIMAL), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


def parse_int(c: Column) -> Column:
    """Digits only, as an int; anything else (``12,5``, ``n/a``) is null."""
    t = F.trim(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def parse_sex(c: Column) -> Column:
    """Upper-cased, trimmed sex code; anything but M or F is null."""
    t = F.upper(F.trim(c))
    return F.when(t.isin("M", "F"), t)
