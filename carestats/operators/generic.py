"""General-purpose operators for extracts whose layout the user describes:
renaming by position, casting to a typed schema, required columns, recoding,
and the filter of rows without usable values with its counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestats.functions.parsing import parse_decimal


def require_columns(df: DataFrame, columns: Sequence[str], purpose: str = "this operation") -> None:
    """Raise ``ValueError`` naming the columns ``purpose`` needs and ``df`` lacks.

    A schema check only: no Spark job runs.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{purpose} needs column(s) {', '.join(missing)}")


def keep_enabled(df: DataFrame, enabled: Sequence[str]) -> DataFrame:
    """Keep only the variables the user enabled, in their order (one
    projection; a missing one is named in the error)."""
    require_columns(df, enabled, "keeping the enabled variables")
    return df.select(*enabled)


def rename_by_position(df: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Keep and name columns by their position in ``df`` (``{name: index}``),
    in one projection."""
    cols = df.columns
    bad = [n for n, i in positions.items() if not 0 <= i < len(cols)]
    if bad:
        raise ValueError(f"no column at the position given for {', '.join(bad)}")
    return df.select(*[F.col(f"`{cols[i]}`").alias(name) for name, i in positions.items()])


def _cast(c: Column, target: T.DataType, patterns: Sequence[str]) -> Column:
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, (T.IntegerType, T.LongType)):
        return F.trim(c.cast("string")).try_cast(target)
    if isinstance(target, T.DoubleType):
        return parse_decimal(c.cast("string"))
    if isinstance(target, T.DateType):
        text = F.trim(c.cast("string"))
        parsed = [F.to_date(F.try_to_timestamp(text, F.lit(p))) for p in patterns]
        return F.coalesce(*parsed) if parsed else text.try_cast("date")
    return c.try_cast(target)


def cast_to_schema(
    df: DataFrame,
    types: Mapping[str, T.DataType],
    date_patterns: Mapping[str, Sequence[str] | str] | None = None,
) -> DataFrame:
    """Cast the named columns; values that do not convert become null.

    Integers and dates are trimmed first; doubles accept a decimal comma;
    a date column may list several patterns, the first that parses wins.
    Columns already of the target type are left as they are.
    """
    date_patterns = date_patterns or {}
    out = []
    for name in df.columns:
        target = types.get(name)
        if target is None or df.schema[name].dataType == target:
            out.append(F.col(name))
            continue
        pats = date_patterns.get(name, ())
        pats = [pats] if isinstance(pats, str) else list(pats)
        out.append(_cast(F.col(name), target, pats).alias(name))
    return df.select(*out)


def recode(df: DataFrame, column: str, mapping: Mapping[str, str], keep_others: bool = True) -> DataFrame:
    """Replace found values of ``column`` by canonical ones from ``mapping``
    (a literal map, evaluated per row without a join); other values are kept
    or, with ``keep_others=False``, set to null."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(table, F.col(column))
    value = F.coalesce(mapped, F.col(column)) if keep_others else mapped
    return df.withColumn(column, value)


class Cleaning:
    """Rows whose ``required`` columns are present and whose ``positive`` columns are above 0.

    Every column is judged on all rows, so the order of the rules changes neither rows nor report.
    """

    def __init__(self, df: DataFrame, required: Sequence[str] = (), positive: Sequence[str] = ()):
        self.columns = [*required, *positive]
        require_columns(df, self.columns, "cleaning rows")
        self._low = {c: F.col(c).isNotNull() & (F.col(c) <= 0) if c in positive else F.lit(False) for c in self.columns}

    def keeps(self) -> Column:
        """Whether a row stays."""
        keep = F.lit(True)
        for c, low in self._low.items():
            keep = keep & F.col(c).isNotNull() & ~low
        return keep

    def counts(self) -> dict[str, Column]:
        """Per column the rows that it alone drops: as missing, and as zero or negative."""
        return {
            name: count for i, (c, low) in enumerate(self._low.items())
            for name, count in ((f"missing{i}", F.count_if(F.col(c).isNull())), (f"low{i}", F.count_if(low)))
        }

    def report(self, counts: DataFrame) -> DataFrame:
        """The row of ``counts`` as a row per column: ``column_name``, ``n_missing``, ``n_nonpositive``."""
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"missing{i}").alias("n_missing"), F.col(f"low{i}").alias("n_nonpositive"))
            for i, c in enumerate(self.columns)
        ])))
