"""Consumption matrices, exposures and frequencies per thousand by
demographic cell ``{is_ALD}_{sexe}_{age_q}`` (88 cells).

Plan shape, chosen for very large line tables where one person or one act
code may hold a large share of the lines:

1. lines are joined once to the members (sex, age band, flag), themselves
   counted per (person, cell) so copies of a person collapse, and summed per
   (code, price, raw rate, kept, cell) within the join's own tasks;
2. exposures and every matrix start from these few sums, which a plan that
   needs both can write once; the mean rate (which decides the rate unit) is
   taken from the lines on the way;
3. a matrix holds its 88 cells as conditional sums on an integer cell index,
   gathered into a map in cell order; exposures are one row of 88 sums,
   broadcast to scale the matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestats import schema as S
from carestats.operators.claims import is_pharmacy
from carestats.operators.joins import MEMBER_KEY


@dataclass(frozen=True)
class LineColumns:
    """Where a kind of consumption line keeps each measure."""

    person: str
    code: str
    price: str
    rate: str
    quantity: str
    act_type: str
    engaged: str
    reimbursed: str
    quantity_calc: str = "quantite_calcule"


CLAIM_LINES = LineColumns(
    person="id_beneficiaire_c",
    code="code_acte",
    price="prix_unitaire",
    rate="taux_remboursement",
    quantity="quantite",
    act_type="type_acte",
    engaged="montant_engage",
    reimbursed="montant_rembourse",
)

DRUG_LINES = LineColumns(
    person="id_beneficiaire_m",
    code="code_medic",
    price="prix_unitaire_m",
    rate="taux_remboursement_m",
    quantity="quantite_medic",
    act_type="type_acte_m",
    engaged="montant_rembourse_m",
    reimbursed="montant_rembourse_m",
)

CELL_KEYS = ["is_ALD", "sexe", "age_q"]
N_CELLS = len(S.CELLS)
_BANDS = len(S.AGE_BANDS)


def unit_rate(rate: Column, mean_rate: Column) -> Column:
    """Rate on a 0-1 scale: divided by 100 when the table's mean rate is
    above 1, then capped at 1 (the rule of ``claims.rates_on_unit_scale``)."""
    scaled = F.when(mean_rate > 1, rate / 100).otherwise(rate)
    return F.when(scaled > 1, F.lit(1.0)).otherwise(scaled)


def line_measures(lines: DataFrame, cols: LineColumns, default_ambulatory_share: float = 1.0) -> DataFrame:
    """The columns of each line that matrices, exposures and the mean rate need.

    ``kept``: price, quantity and rate above 0 (a rate is positive on either
    scale). Raw rates are kept so the unit can be fixed afterwards. Without an
    act-type column, ``default_ambulatory_share`` of each line's quantity
    counts as ambulatory, and all of it in pharmacies. Without a committed
    amount the reimbursed one stands in; without that, ``kept_lines`` derives it.
    """
    price, rate, q = F.col(cols.price), F.col(cols.rate), F.col(cols.quantity)
    qc = F.col(cols.quantity_calc)
    if cols.act_type in lines.columns:
        ambulatory = F.when(F.col(cols.act_type) == S.AMBULATORY, qc).otherwise(0)
    else:
        share = F.when(is_pharmacy(F.col(cols.code)), 1.0).otherwise(float(default_ambulatory_share))
        ambulatory = qc * share
    amounts = {"engage": cols.engaged if cols.engaged in lines.columns else cols.reimbursed, "remb": cols.reimbursed}
    return lines.select(
        cols.person, cols.code, cols.price, cols.rate,
        F.coalesce((price > 0) & (q > 0) & (rate > 0), F.lit(False)).alias("kept"),
        qc.alias("qt"),
        ambulatory.alias("qt_amb"),
        *[F.col(source).alias(name) for name, source in amounts.items() if source in lines.columns],
    )


def with_members(lines: DataFrame, members_with_flags: DataFrame, cols: LineColumns) -> DataFrame:
    """Lines joined to members and summed per (code, price, rate, kept, cell).

    A person present k times among the members counts k times. Members are
    first counted per (person, cell), so repeated member rows — however
    many copies of one person there are — become one row with a
    multiplicity; the line measures are multiplied by it. Lines of unknown
    persons drop out: they belong to no cell. The sums start in the join's own
    tasks, so only the few thousand code, price and rate combinations of each
    cell are shuffled after it.
    """
    m = members_with_flags.groupBy(F.col(MEMBER_KEY).alias("__person"), *CELL_KEYS).agg(
        F.count(F.lit(1)).alias("__mult")
    )
    joined = lines.join(m, lines[cols.person] == m["__person"], "inner")
    measures = {c: F.sum(F.col(c) * F.col("__mult")).alias(c) for c in ("qt", "qt_amb", "engage", "remb") if c in lines.columns}
    return joined.groupBy(cols.code, cols.price, cols.rate, "kept", *CELL_KEYS).agg(
        F.sum("__mult").alias("n_lines"), *measures.values()
    )


def mean_rate(lines: DataFrame, cols: LineColumns) -> DataFrame:
    """One row: the mean of the non-null raw rates of all lines."""
    return lines.agg(F.avg(cols.rate).alias("__mean_rate"))


def kept_lines(joined: DataFrame, mean: DataFrame, cols: LineColumns, pharmacy: bool | None) -> DataFrame:
    """Joined aggregates the matrices keep, with the rate on a 0-1 scale.

    ``mean`` is the row of ``mean_rate``. ``pharmacy`` True keeps pharmacy codes, False drops
    them, None keeps all.
    """
    cond = F.col("kept") & F.col("sexe").isNotNull()
    if pharmacy is True:
        cond = cond & is_pharmacy(F.col(cols.code))
    elif pharmacy is False:
        cond = cond & ~is_pharmacy(F.col(cols.code))
    kept = (
        joined.filter(cond)
        .crossJoin(F.broadcast(mean))  # one row
        .withColumn(cols.rate, unit_rate(F.col(cols.rate), F.col("__mean_rate")))
        .drop("__mean_rate")
    )
    amount = F.col(cols.price) * F.col(cols.rate) * F.col("qt")
    return kept.withColumns({c: amount for c in ("engage", "remb") if c not in kept.columns})


def consumption_cells(kept: DataFrame, cols: LineColumns = CLAIM_LINES) -> DataFrame:
    """Long-form consumption per (code, price, rate, is_ALD, sexe, age_q):
    qt = effective quantity, qt_amb = its ambulatory part, engage = committed
    amount (null when all are null)."""
    return kept.groupBy(cols.code, cols.price, cols.rate, *CELL_KEYS).agg(
        F.sum("qt").cast("bigint").alias("qt"),
        F.sum("qt_amb").cast("bigint").alias("qt_amb"),
        F.sum("engage").alias("engage"),
    )


# The 88-cell expressions are written as SQL text: one parse in the JVM
# instead of hundreds of calls from Python.
_INDEX_SQL = (
    "CASE WHEN is_ALD IN (0, 1) AND sexe IN ('M', 'F') AND age_q BETWEEN 1 AND {bands} "
    "THEN CAST(is_ALD * {per_ald} + CASE WHEN sexe = 'M' THEN 0 ELSE {bands} END + age_q - 1 AS INT) END"
).format(bands=_BANDS, per_ald=len(S.SEXES) * _BANDS)
_KEYS_SQL = "array(" + ", ".join(f"'{c}'" for c in S.CELLS) + ")"


def with_cell_index(df: DataFrame) -> DataFrame:
    """Add ``__idx``, the cell position 0..87 (null outside the 88 cells),
    computed once per row before the 88 conditional sums."""
    return df.withColumn("__idx", F.expr(_INDEX_SQL))


def _cell_sums(value: str) -> list[Column]:
    return [F.expr(f"sum(CASE WHEN __idx = {i} THEN {value} END) AS __c{i}") for i in range(N_CELLS)]


def _cells_values() -> Column:
    """The 88 cell sums as an array in cell order."""
    return F.expr("array(" + ", ".join(f"CAST(coalesce(__c{i}, 0) AS BIGINT)" for i in range(N_CELLS)) + ")")


def _cells_map() -> Column:
    return F.map_from_arrays(F.expr(_KEYS_SQL), F.col("__values"))


def _cells_total() -> Column:
    return F.expr(" + ".join(f"CAST(coalesce(__c{i}, 0) AS BIGINT)" for i in range(N_CELLS)))


def consumption_matrix(kept: DataFrame, cols: LineColumns = CLAIM_LINES) -> DataFrame:
    """Matrix per (code, price, rate): ambulatory share, mean committed (for
    drugs: reimbursed) amount per unit, total and the 88 cells.

    Lines with a null flag or an age band outside 1..22 count in
    ``qt_totale`` but in no cell; ``qt_unallocated`` holds them.
    ``montant_rembourse_pre`` is the reimbursed total of the kept lines;
    ``__values`` repeats the cells as an array in cell order.
    """
    grouped = with_cell_index(kept).groupBy(cols.code, cols.price, cols.rate).agg(
        F.sum("qt").alias("qt_totale"),
        F.sum("qt_amb").alias("__qt_amb"),
        F.sum("engage").alias("__engage"),
        F.sum("remb").alias("montant_rembourse_pre"),
        *_cell_sums("qt"),
    )
    grouped = grouped.withColumn("__values", _cells_values())
    qt = F.col("qt_totale")
    return grouped.select(
        cols.code,
        cols.price,
        cols.rate,
        F.try_divide(F.col("__qt_amb"), qt).alias("part_amb"),
        F.try_divide(F.col("__engage"), qt).alias("montant_engage_moy"),
        qt.cast("bigint").alias("qt_totale"),
        (qt - _cells_total()).cast("bigint").alias("qt_unallocated"),
        _cells_map().alias("cells"),
        "montant_rembourse_pre",
        "__values",
    )


def pharmacy_matrix(kept: DataFrame) -> DataFrame:
    """Pharmacy matrix: one row per rate, code 'Pharmacie', with quantity-
    weighted mean price, committed amount per unit and ambulatory share."""
    grouped = with_cell_index(kept).groupBy("taux_remboursement").agg(
        F.sum("qt").alias("qt_totale"),
        F.sum(F.col("prix_unitaire") * F.col("qt")).alias("__price_x_qt"),
        F.sum("qt_amb").alias("__qt_amb"),
        F.sum("engage").alias("__engage"),
        F.sum("remb").alias("montant_rembourse_pre"),
        *_cell_sums("qt"),
    )
    grouped = grouped.withColumn("__values", _cells_values())
    qt = F.col("qt_totale")
    return grouped.select(
        F.lit(S.PHARMACY_LABEL).alias("code_acte"),
        "taux_remboursement",
        F.try_divide(F.col("__price_x_qt"), qt).alias("prix_unitaire_moy"),
        F.try_divide(F.col("__engage"), qt).alias("prix_engage_moy"),
        F.try_divide(F.col("__qt_amb"), qt).alias("part_amb_moy"),
        qt.cast("bigint").alias("qt_totale"),
        (qt - _cells_total()).cast("bigint").alias("qt_unallocated"),
        _cells_map().alias("cells"),
        "montant_rembourse_pre",
        "__values",
    )


def exposure_row(counts: DataFrame, value: str) -> DataFrame:
    """One row of 88 columns ``__e{i}``: the sum of ``value`` per cell.

    Rows are summed per cell index first, so the 88 conditional sums run over
    at most 89 rows.
    """
    per_cell = with_cell_index(counts).groupBy("__idx").agg(F.sum(value).alias("__n"))
    return per_cell.agg(
        *[
            F.expr(f"CAST(coalesce(sum(CASE WHEN __idx = {i} THEN __n END), 0) AS BIGINT) AS __e{i}")
            for i in range(N_CELLS)
        ]
    )


def exposure_rows(row: DataFrame) -> DataFrame:
    """The 88 rows (cell, is_ALD, sexe, age_q, n) of an exposure row."""
    cells = ((a, s, b) for a in S.ALD_VALUES for s in S.SEXES for b in S.AGE_BANDS)
    entries = ", ".join(
        f"struct('{a}_{s}_{b}' AS cell, {a} AS is_ALD, '{s}' AS sexe, CAST({b} AS BIGINT) AS age_q, __e{i} AS n)"
        for i, (a, s, b) in enumerate(cells)
    )
    return row.selectExpr(f"inline(array({entries}))")


def line_exposure(joined: DataFrame) -> DataFrame:
    """Exposure row from the member-joined line aggregates: joined line rows
    per cell (lines, not persons)."""
    return exposure_row(joined, "n_lines")


def member_exposure(members_with_flags: DataFrame) -> DataFrame:
    """Exposure row of member rows per cell (repeated rows count each time)."""
    return exposure_row(members_with_flags.withColumn("__one", F.lit(1)), "__one")


def frequency(matrix: DataFrame, exposure: DataFrame) -> DataFrame:
    """Scale every cell of a matrix to a frequency per thousand exposed:
    1000 x value / exposure of the cell, 0 when the exposure is 0.

    ``exposure`` is a one-row frame of 88 sums, broadcast to every row. A
    matrix built here carries its cells as an ordered array (``__values``);
    any other matrix is read through its map keys.
    """
    if "__values" in matrix.columns:
        cell = [f"__values[{i}]" for i in range(N_CELLS)]
    else:
        cell = [f"cells['{k}']" for k in S.CELLS]
    values = ", ".join(
        f"CASE WHEN __e{i} = 0 THEN CAST(0 AS DOUBLE) ELSE 1000.0D * {cell[i]} / __e{i} END"
        for i in range(N_CELLS)
    )
    scaled = F.expr(f"map_from_arrays({_KEYS_SQL}, array({values}))")
    return (
        matrix.crossJoin(F.broadcast(exposure))  # one row
        .withColumn("cells", scaled)
        .drop(*[f"__e{i}" for i in range(N_CELLS)], "qt_unallocated", "montant_rembourse_pre", "__values")
    )


def reconcile(matrix: DataFrame, price_col: str, rate_col: str) -> DataFrame:
    """One row beside a matrix: reimbursed total of the kept lines versus the
    total implied by the matrix (price x rate x quantity), and the quantity
    split between cells and unallocated."""
    return matrix.agg(
        F.sum("montant_rembourse_pre").alias("montant_rembourse_pre"),
        F.sum(F.col(price_col) * F.col(rate_col) * F.col("qt_totale")).alias("montant_rembourse_post"),
        F.sum("qt_totale").cast("bigint").alias("qt_totale"),
        F.sum(F.col("qt_totale") - F.col("qt_unallocated")).cast("bigint").alias("qt_cells"),
        F.sum("qt_unallocated").cast("bigint").alias("qt_unallocated"),
    )
