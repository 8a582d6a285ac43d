"""Projected populations and predicted costs, against plain loops and laws."""

from __future__ import annotations

import shutil
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carestats.operators import outlook
from carestats.plans import studies
from tests.compare import diff, duckdb_rows


def test_population_moves_and_ages_year_by_year(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    got = studies.population_cost_projection(spark, source, str(tmp_path), last_year=2026).collect()

    rates = defaultdict(list)
    for row in studies.member_movements(spark, source).collect():
        rates[row.statut_debut, row.sexe, row.age_q].append((row.statut_fin, row.taux))
    cost, persons = defaultdict(float), defaultdict(dict)
    for row in studies.cost_per_insured(spark, source).collect():
        cost[row.sexe, row.age_q] += row.montant
        persons[row.sexe, row.age_q][row.is_ALD] = row.n_assures
    log = outlook.movements_by_age(studies.typed.typed_member_log(studies.read_member_log(spark, source))).collect()
    population, entrants = defaultdict(float), defaultdict(float)
    for row in log:
        if row.statut_fin != "Sorti":
            population[row.statut_fin, row.sexe, row.age] += row.n
            if row.statut_debut == "Absent":
                entrants[row.statut_fin, row.sexe, row.age] += row.n
    want = []
    for year in range(2023, 2027):
        bands = defaultdict(float)
        for (status, sex, age), n in population.items():
            bands[status, sex, age // 5 + 1] += n
        for (status, sex, band), n in bands.items():
            insured = sum(persons[sex, band].values())
            want.append((year, status, sex, band, n, n * cost[sex, band] / insured if insured else None))
        later = defaultdict(float, entrants)
        for (status, sex, age), n in population.items():
            for after, rate in rates.get((status, sex, (age + 1) // 5 + 1), []):
                if after != "Sorti":
                    later[after, sex, age + 1] += n * rate
        population = later
    assert diff(got, want) == []


REAL_COSTS = """
WITH known AS (
  SELECT id_prestation, id_beneficiaire_c AS id, montant_rembourse AS m, date_debut_soin AS d, date_liquidation AS l FROM prestations
  WHERE regexp_full_match(date_debut_soin, '[0-9]{8}') AND date_debut_soin < '2024' AND date_reception < '2024' AND date_liquidation < '2024'
    AND try_strptime(date_debut_soin, '%Y%m%d') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_prestation ORDER BY date_liquidation DESC) = 1)
SELECT count(*) FILTER (own <> 0), sum(own) FROM (
  SELECT id, sum(m) AS own FROM known WHERE d >= '2023' AND id IN (SELECT id_beneficiaire FROM envois_affilies WHERE date_extraction < TIMESTAMP '2023-01-01')
  GROUP BY id)
"""


@pytest.fixture(scope="module")
def predicted(spark, data_root):
    return {r.id_beneficiaire: r for r in studies.next_year_costs(spark, f"{data_root}/sf0.01").collect()}


def test_predicted_costs_find_the_expensive_persons(predicted, data_root):
    rows = sorted(predicted.values(), key=lambda r: -r.cout_prevu)
    real = sum(r.cout_2023 for r in rows)
    assert diff([(sum(r.cout_2023 != 0 for r in rows), real)], duckdb_rows(f"{data_root}/sf0.01", REAL_COSTS)[1]) == []
    assert 0.9 < sum(r.cout_prevu for r in rows) / real < 1.1 and min(r.cout_prevu for r in rows) >= 0
    assert sum(r.cout_2023 for r in rows[: len(rows) // 10]) > 0.25 * real


def test_nothing_of_the_year_enters_its_prediction(spark, predicted, data_root, tmp_path):
    """Records, agreements and claims of 2023 and later go; the predictions stay."""
    source = f"{data_root}/sf0.01"
    log = pq.read_table(f"{source}/envois_affilies.parquet")
    pq.write_table(log.filter(pc.less(log["date_extraction"].cast(pa.timestamp("us")), pa.scalar(1672531200000000, pa.timestamp("us")))), tmp_path / "envois_affilies.parquet")
    for name, column in (("accords_ald", "date_debut_accord_ald"), ("prestations", "date_liquidation")):
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(table.filter(pc.less(table[column], "2023")), tmp_path / f"{name}.parquet")
    shutil.copyfile(f"{source}/affilies.parquet", tmp_path / "affilies.parquet")
    before = {r.id_beneficiaire: r for r in studies.next_year_costs(spark, str(tmp_path)).collect()}
    assert before.keys() == predicted.keys()
    assert all(abs(before[i].cout_prevu - r.cout_prevu) < 1e-9 and before[i].cout_2023 == 0 for i, r in predicted.items())
