"""Quality reports, joins and category lists on rows small enough to compute by hand (made-up values)."""

from __future__ import annotations

import pytest
from carestats.operators import inputs, joins, members
from carestats.plans import catalog
from tests.compare import diff

SCHEMA = (
    "id_beneficiaire string, id_adherent string, type_adherent string, type_beneficiaire string, sexe string, "
    "assiette_cotisation double, age int, type_benef string"
)
ROWS = [
    ("B1", "A1", "Actif", "Adhérent", "M", 100.0, 40, "Actif"),
    ("B2", "A1", "Actif", "Conjoint", None, None, 38, "Conjoint"),
    ("B3", "A2", "Actif", "Adhérent", None, -5.0, 14, "Actif"),
    ("B4", "A2", "Actif", "Conjoint", "F", None, 111, "Conjoint"),
    ("B5", "A3", "Veuf", "Adhérent", "F", 0.0, 15, "Veuf"),
    ("B6", None, "Actif", "Adhérent", "M", 300.0, 71, "Actif"),
    ("B7", "A3", "Veuf", "Enfant", "M", None, None, "Enfant"),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def same(df, *rows) -> bool:
    return diff(df.collect(), rows) == []


def test_ages_of_a_dormant_population(people):
    got = members.repair_age_dormant(people).select("id_beneficiaire", "age_corr", "age_q")
    overall = (40 + 38 + 14 + 111 + 15 + 71) / 6
    ages = {"M": (55.0, 12), "F": (63.0, 13), None: (overall, 10)}
    assert same(got, *[(row[0], *ages[row[4]]) for row in ROWS])


def test_share_of_boys_and_prevalence(spark):
    children = spark.createDataFrame(
        [("Enfant", "M", 3.0), ("Enfant", None, 3.0), ("Enfant", "F", 3.0), ("Enfant", "M", 4.0), ("Enfant", "M", None), ("Conjoint", "M", 4.0)],
        "type_beneficiaire string, sexe string, age_corr double",
    )
    assert same(inputs.child_sex_ratio(children), (3.0, 1, 3, 1 / 3), (4.0, 1, 1, 1.0))
    flags = spark.createDataFrame([(40.0, "M", 1), (40.0, "M", 1), (40.0, "M", 0), (41.0, "F", 0), (None, "F", 1)], "age_corr double, sexe string, is_ALD int")
    unmatched = spark.createDataFrame([(2, 4, 0.5)], "n_unmatched long, n_right long, share double")
    assert same(inputs.ald_prevalence(flags, unmatched), (40.0, "M", 3.0, 1, 0.75, 0.25), (41.0, "F", 0.0, 1, 0.0, 1.0))


def test_joins_and_unmatched_rows(spark):
    known = spark.createDataFrame([("B1", 1), ("B1", 2), ("B2", 3)], "id_beneficiaire string, n int")
    flags = spark.createDataFrame([("B1", 1), ("B9", 0)], "id_beneficiaire_ald string, is_ALD int")
    matched, alone, unknown = [("B1", 1, "B1", 1), ("B1", 2, "B1", 1)], ("B2", 3, None, None), (None, None, "B9", 0)
    assert same(joins.join_members_flags(known, flags, "left"), *matched, alone)
    assert same(joins.join_members_flags(known, flags, "right"), *matched, unknown)
    assert same(joins.join_members_flags(known, flags, "full"), *matched, alone, unknown)
    assert same(joins.unmatched_ald(known, flags), (1, 2, 0.5))
    assert same(joins.unmatched_ald(known, flags.where("false")), (0, 0, None))
    lines = spark.createDataFrame([("B1",), ("B9",), ("B9",), ("B1 ",)], "id_beneficiaire_c string")
    assert same(joins.unmatched_claims(lines, known), (3, 2, 3, 2 / 3))


def test_preview_shows_the_first_rows_in_order(spark, data_root):
    rows = catalog.typed_members(spark, f"{data_root}/odd").collect()
    first = sorted(rows, key=lambda row: [(v is not None, v) if v is not None else (False,) for v in row])[:50]
    assert [tuple(r) for r in catalog.preview_rows(spark, f"{data_root}/odd").collect()] == [tuple(r) for r in first]
