"""Invariants of the actuarial inputs over the test tables."""

from __future__ import annotations

import math
from collections import defaultdict

from carestats.plans import catalog


def test_headcounts_sum_to_population(spark, sf001):
    pops = {r.population: r.n_rows for r in catalog.population_missing(spark, sf001).collect()}
    for fn, col, pop in [
        (catalog.active_headcount, "effectifs_actifs_cotisants", "actives"),
        (catalog.retired_headcount, "effectifs_retraites", "retired"),
        (catalog.survivor_headcount, "effectifs_conjoints_survivants", "survivors"),
        (catalog.dormant_headcount, "effectifs_dormants", "everyone"),
    ]:
        total = sum(getattr(r, col) for r in fn(spark, sf001).collect())
        assert math.isclose(total, pops[pop], rel_tol=1e-9)


def test_new_active_weights_sum_to_one(spark, sf001):
    rows = catalog.new_actives(spark, sf001).collect()
    assert rows
    assert math.isclose(sum(r.poids for r in rows), 1.0, rel_tol=1e-9)


def test_distribution_shares_sum_to_one_per_sex(spark, sf001):
    for fn in (catalog.base_distribution_actives, catalog.base_distribution_pensioners):
        per_sex = defaultdict(float)
        for r in fn(spark, sf001).collect():
            per_sex[r.sexe] += r.share
        assert set(per_sex) <= {"M", "F"}
        for v in per_sex.values():
            assert math.isclose(v, 1.0, rel_tol=1e-9)


def test_densified_tables_cover_ages_0_to_110(spark, sf001):
    ages = {r.age for r in catalog.densify_pivot(spark, sf001).collect()}
    assert set(float(a) for a in range(111)) <= ages
    ratio = {r.age: r.taux_masc for r in catalog.densify_no_sex(spark, sf001).collect()}
    assert set(float(a) for a in range(111)) <= set(ratio)


def test_redistribution_keeps_rows_and_is_repeatable(spark, sf001):
    first = sorted(catalog.redistribute_categories(spark, sf001).collect())
    second = sorted(catalog.redistribute_categories(spark, sf001).collect())
    assert first == second
    typed = catalog.typed_claims(spark, sf001)
    assert sum(r.n for r in first) == typed.filter("type_acte IS NOT NULL").count()
    unassigned = sum(r.n_rows for r in catalog.unassigned_categories(spark, sf001).collect())
    assert sum(r.moved for r in first) == unassigned
