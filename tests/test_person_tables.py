"""Tables stored by person: nothing lost, very active persons split, joins without a shuffle."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestats.operators import costs
from carestats.plans import catalog, studies
from carestats.sources.person_tables import KEYS, PART, read_by_person, write_by_person
from tests.compare import diff

MEMBERS = [("A", "F", 3, 0), ("B", "M", 4, 1), ("C", "M", 4, 1), ("D", "F", 3, 0), (None, "F", 3, 0)]
CARE = [(i, "A", 1.0) for i in range(500)] + [(500, "B", None), (501, "X", 9.0)] + [(600 + i, None, 2.0) for i in range(90)]
DRUGS = [(1, "A", 5.0), (1, "A", 5.0), (2, "D", 0.5), (3, None, 1.0)]


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every table counts as large
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _tables(spark):
    members = spark.createDataFrame(MEMBERS, "id_beneficiaire string, sexe string, age_q int, is_ALD int")
    care = spark.createDataFrame(CARE, "id_prestation long, id_beneficiaire_c string, montant_rembourse double")
    drugs = spark.createDataFrame(DRUGS, "id_delivrance long, id_beneficiaire_m string, montant_rembourse_m double")
    return members, {"claims": (care, "id_beneficiaire_c"), "drugs": (drugs, "id_beneficiaire_m")}


def test_every_line_meets_its_member_once_without_a_shuffle(spark, tmp_path, no_broadcast):
    members, lines = _tables(spark)
    write_by_person(members, lines, f"{tmp_path}/it's", part_lines=40)
    stored = read_by_person(spark, f"{tmp_path}/it's")
    joined = stored["claims"].join(stored["members"], KEYS, "left")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    sexes = {person: sex for person, sex, *_ in MEMBERS if person}
    assert Counter((r.id_prestation, r.sexe) for r in joined.collect()) == Counter((i, sexes.get(person)) for i, person, _ in CARE)
    parts = {r.id_beneficiaire_c: r.n for r in stored["claims"].groupBy("id_beneficiaire_c").agg(F.count_distinct(PART).alias("n")).collect()}
    assert parts["A"] == 13 and parts["B"] == 1 and parts[None] > 1


def test_care_and_drug_costs_by_hand(spark, tmp_path, no_broadcast):
    members, lines = _tables(spark)
    want = [("F", 3, 0, 2, 1, 2, 1, 500.0, 10.5), ("M", 4, 1, 2, 1, 0, 0, 0.0, 0.0)]
    for part_lines in (40, 1_000):
        stored = write_by_person(members.where("id_beneficiaire IS NOT NULL"), lines, f"{tmp_path}/{part_lines}", part_lines)
        assert diff(costs.care_and_drug_costs(stored["members"], stored["claims"], stored["drugs"], KEYS).collect(), want) == []
    nothing = {name: (rows.where("false"), person) for name, (rows, person) in lines.items()}
    stored = write_by_person(members.where("false"), nothing, f"{tmp_path}/none")
    assert costs.care_and_drug_costs(stored["members"], stored["claims"], stored["drugs"], KEYS).count() == 0


def test_care_and_drug_costs_cover_all_persons(spark, data_root):
    source = f"{data_root}/odd"
    got = studies.care_and_drug_costs(spark, source).agg(*[F.sum(c) for c in ("n_personnes", "n_avec_medicaments", "montant_medicaments")]).first()
    persons = catalog.typed_members(spark, source).select("id_beneficiaire").dropna().distinct()
    drugs = catalog.typed_drugs(spark, source).join(persons, F.col("id_beneficiaire_m") == F.col("id_beneficiaire"), "left_semi")
    want = drugs.agg(F.count_distinct("id_beneficiaire_m"), F.sum("montant_rembourse_m")).first()
    assert got[0] == persons.count() and got[1] == want[0] and abs(got[2] - want[1]) < 0.01
