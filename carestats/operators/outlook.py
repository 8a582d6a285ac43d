"""What comes next: the insured population and its cost in later years, and each person's next year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats.operators.agreements import ald_flag
from carestats.operators.claims import current_lines
from carestats.operators.history import ABSENT, LEFT, records_at, status

#: Persons of average cost that every class of persons is mixed with, so that small classes say little.
MIXED_IN = 20


def _band(age: Column) -> Column:
    return F.floor(age / 5) + 1


def movements_by_age(log: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Persons by status at the start and the end of ``year``, sex and age completed in it."""
    days = {"debut": f"{year}-01-01", "fin": f"{year + 1}-01-01"}
    age = (F.lit(year) - F.year("fin.dnaissance")).cast("int")
    return records_at(log, days).groupBy(
        *[status(name, day).alias(f"statut_{name}") for name, day in days.items()], F.col("fin.sexe").alias("sexe"), age.alias("age")
    ).agg(F.count("*").cast("double").alias("n")).where("sexe IS NOT NULL AND age IS NOT NULL")


def first_population(moves: DataFrame, only_new: bool = False) -> DataFrame:
    """The persons insured after ``moves``, or those of them who were absent before."""
    insured = moves.where(~F.col("statut_fin").eqNullSafe(LEFT))
    if only_new:
        insured = insured.where(F.col("statut_debut") == ABSENT)
    return insured.groupBy(F.col("statut_fin").alias("statut"), "sexe", "age").agg(F.sum("n").alias("effectif"))


def movement_rates(moves: DataFrame) -> DataFrame:
    """The share of each next status among persons of one status, sex and age band."""
    counts = moves.groupBy("statut_debut", "statut_fin", "sexe", _band(F.col("age")).alias("age_q")).agg(F.sum("n").alias("n"))
    totals = counts.groupBy("statut_debut", "sexe", "age_q").agg(F.sum("n").alias("total"))
    same = F.col("c.statut_debut").eqNullSafe(F.col("t.statut_debut")) & (F.col("c.sexe") == F.col("t.sexe")) & (F.col("c.age_q") == F.col("t.age_q"))
    return counts.alias("c").join(totals.alias("t"), same).select("c.statut_debut", "c.statut_fin", "c.sexe", "c.age_q", (F.col("n") / F.col("total")).alias("taux"))


def next_population(population: DataFrame, rates: DataFrame, entrants: DataFrame) -> DataFrame:
    """The population a year later: everyone ages and moves by ``rates``, some leave, ``entrants`` join.

    Persons whose status, sex and new age band have no rates leave too. Fractions of persons stay.
    """
    older = population.withColumn("age", F.col("age") + 1)
    same = (
        F.col("statut").eqNullSafe(F.col("statut_debut")) & (F.col("p.sexe") == F.col("r.sexe")) & (_band(F.col("age")) == F.col("age_q"))
    )
    moved = older.alias("p").join(rates.where(~F.col("statut_fin").eqNullSafe(LEFT)).alias("r"), same).select(
        F.col("statut_fin").alias("statut"), "p.sexe", "age", (F.col("effectif") * F.col("taux")).alias("effectif")
    )
    return moved.unionByName(entrants).groupBy("statut", "sexe", "age").agg(F.sum("effectif").alias("effectif"))


def population_costs(populations: DataFrame, costs: DataFrame) -> DataFrame:
    """Persons per year, status, sex and age band, and their cost at the mean cost of sex and band.

    ``costs`` has a row per illness flag, sex, age band and kind of care, as ``cost_per_insured`` gives it.
    """
    cells = costs.groupBy("is_ALD", "sexe", "age_q").agg(F.max("n_assures").alias("n"), F.sum("montant").alias("montant"))
    means = cells.groupBy("sexe", "age_q").agg((F.sum("montant") / F.sum("n")).alias("mean"))
    persons = populations.groupBy("annee", "statut", "sexe", _band(F.col("age")).alias("age_q")).agg(F.sum("effectif").alias("effectif"))
    return persons.where("effectif > 0").join(means, ["sexe", "age_q"], "left").select(
        "annee", "statut", "sexe", "age_q", "effectif", (F.col("effectif") * F.col("mean")).alias("cout")
    )


def costs_known_at_end(typed: DataFrame, year: int) -> DataFrame:
    """Cost and claim lines of the care of ``year`` per person, from the lines settled by its end."""
    end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    known = typed.where((F.col("date_debut_soin") <= end) & (F.col("date_reception") <= end) & (F.col("date_liquidation") <= end))
    return current_lines(known).where(F.year("date_debut_soin") == year).groupBy(F.col("id_beneficiaire_c").alias("id_beneficiaire")).agg(
        F.coalesce(F.sum("montant_rembourse"), F.lit(0.0)).alias(f"cout_{year}"), F.count("*").alias(f"lignes_{year}")
    )


def _with_costs(persons: DataFrame, agreements: DataFrame, costs: list[DataFrame], year: int) -> DataFrame:
    """``persons`` with their ``costs`` and the class they are in at the start of ``year``.

    Persons are of one class if they had about as many claim lines last year and were both under a
    chronic-illness agreement or not. Lines tell more about the next year than their cost does.
    """
    begun = agreements.where(F.col("date_debut_accord_ald") < F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    ill = ald_flag(begun, year - 1).where("is_ALD = 1").select(F.col("id_beneficiaire_ald").alias("id_beneficiaire"), "is_ALD")
    for part in [*costs, ill]:
        persons = persons.join(part, "id_beneficiaire", "left")
    return persons.fillna(0).withColumn("size", F.floor(2 * F.log2(F.col(f"lignes_{year - 1}") + 1)))


def next_year_costs(log: DataFrame, agreements: DataFrame, typed: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Each person's cost of ``year`` as it could be predicted before, beside the real one.

    Persons are those with a record at the start of ``year``. Each is expected to cost what those
    who were of the same class a year earlier went on to cost, on average, at the level of the last
    known costs. Nothing sent, begun or settled in ``year`` enters the prediction.
    """
    persons = records_at(log, {"record": f"{year}-01-01"}).select("id_beneficiaire")
    before, last, real = (costs_known_at_end(typed, y) for y in (year - 2, year - 1, year))
    earlier = _with_costs(persons, agreements, [before, last], year - 1)
    classes = earlier.groupBy("size", "is_ALD").agg(F.count("*").alias("n"), F.sum(f"cout_{year - 1}").alias("total"))
    average = earlier.agg(F.avg(f"cout_{year - 1}").alias("average"))
    now = _with_costs(persons, agreements, [last, real], year)
    expected = (F.coalesce("total", F.lit(0.0)) + MIXED_IN * F.col("average")) / (F.coalesce("n", F.lit(0)) + MIXED_IN)
    # As few classes as a number of lines has half powers of two; one row with the average.
    predicted = now.join(F.broadcast(classes), ["size", "is_ALD"], "left").crossJoin(F.broadcast(average)).select(
        "id_beneficiaire", f"cout_{year - 1}", f"cout_{year}", F.greatest(expected, F.lit(0.0)).alias("expected")
    )
    # Classes fill differently from year to year: all predictions together keep the level of the last known cost.
    level = predicted.agg(F.greatest(F.try_divide(F.avg(f"cout_{year - 1}"), F.avg("expected")), F.lit(0.0)).alias("level"))
    return predicted.crossJoin(F.broadcast(level)).select(
        "id_beneficiaire", f"cout_{year - 1}", f"cout_{year}", (F.col("expected") * F.coalesce("level", F.lit(1.0))).alias("cout_prevu")
    )
