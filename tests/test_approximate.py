"""Approximate queries against brute-force exact values: every estimate within 5%, counts exact."""

import math

import pytest

from compare import duckdb_rows
from wardflow.plans import warehouse_jobs


def q_exact(values, q):
    """The smallest value with at least q * n values at or below it."""
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * abs(exact) + 1e-9


def test_approx_case_counts(spark, sf001):
    got = {r.month: r for r in warehouse_jobs.approx_case_counts(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT CAST(date_trunc('month', v.start_date) AS DATE), count(DISTINCT f.encounter_num),
               count(DISTINCT f.patient_num), count(DISTINCT f.concept_cd)
        FROM observation_fact f JOIN visit_dimension v ON v.encounter_num = f.encounter_num GROUP BY 1""")
    assert len(got) == len(rows)
    for month, cases, patients, concepts in rows:
        r = got[month]
        assert close(r.approx_cases, cases) and close(r.approx_patients, patients) and close(r.approx_concepts, concepts)


def test_length_of_stay_quantiles(spark, sf001):
    got = {r.month: r for r in warehouse_jobs.length_of_stay_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        SELECT CAST(date_trunc('month', start_date) AS DATE), (epoch_us(end_date) - epoch_us(start_date)) / 60000000.0
        FROM visit_dimension WHERE start_date IS NOT NULL AND end_date IS NOT NULL""")
    by_month = {}
    for month, stay in rows:
        by_month.setdefault(month, []).append(float(stay))
    assert set(got) == set(by_month)
    for month, stays in by_month.items():
        r = got[month]
        assert r.n_visits == len(stays)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert close(est, q_exact(stays, q)), (month, q)


@pytest.mark.parametrize("sf", ["sf001", "odd"])
def test_vital_sign_quantiles(spark, request, sf):
    location = request.getfixturevalue(sf)
    got = {r.concept_cd: r for r in warehouse_jobs.vital_sign_quantiles(spark, location).collect()}
    _, rows = duckdb_rows(location, """
        SELECT concept_cd, CAST(nval_num AS DOUBLE) FROM observation_fact
        WHERE modifier_cd = '@' AND nval_num IS NOT NULL AND concept_cd IN
              ('LOINC:9279-1', 'LOINC:20564-1', 'LOINC:8480-6', 'LOINC:8867-4', 'LOINC:8329-5', 'LOINC:72514-3')""")
    by_code = {}
    for code, value in rows:
        by_code.setdefault(code, []).append(value)
    assert set(got) == set(by_code)
    for code, values in by_code.items():
        r = got[code]
        assert r.n_values == len(values)
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert close(est, q_exact(values, q)), (code, q)
