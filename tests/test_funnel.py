"""The hand-worked attrition funnel: each step removes the encounters it should."""

from wardflow.operators import cohort as C
from wardflow.plans import extract, tables
from wardflow.plans.catalog import Catalog

from warehouse_rows import funnel_warehouse

CRITERIA = C.CohortCriteria(start="2024-01-01", end="2024-01-31", registry="CLINI")


def test_funnel_counts(spark):
    wh = funnel_warehouse(spark)
    row = C.attrition_funnel(C.flag_cohort(wh, CRITERIA), CRITERIA.registry).collect()[0].asDict()
    assert row == {
        "total_clini_cases": 8, "total_p21_cases": 4,
        "valid_clini_cases": 6, "valid_p21_cases": 3,
        "filtered_clini_cases_age": 5, "filtered_p21_cases_age": 2,
        "filtered_clini_cases_diagnoses": 4, "filtered_p21_cases_diagnoses": 2,
        "filtered_clini_cases_cedis": 3, "filtered_p21_cases_cedis": 1,
        "filtered_clini_cases_cedis_icd": 2,
    }


def test_survivors_and_billed_cases(spark):
    wh = funnel_warehouse(spark)
    cohort = C.study_cohort_of(C.flag_cohort(wh, CRITERIA))
    assert sorted(r.encounter_num for r in cohort.collect()) == [1, 5]
    enc = tables.encounter_table(cohort, wh.facts, Catalog("CLINI"))
    assert sorted(r.encounter_num for r in enc.collect()) == [1, 5]
    assert [r.encounter_num for r in tables.billing_cases(cohort, wh.facts, Catalog("CLINI")).collect()] == [1]


def test_funnel_counts_never_rise(spark):
    wh = funnel_warehouse(spark)
    row = C.attrition_funnel(C.flag_cohort(wh, CRITERIA), CRITERIA.registry).collect()[0]
    all_cases = [row[i] for i in (0, 2, 4, 6, 8, 10)]
    billed = [row[i] for i in (1, 3, 5, 7, 9)]
    assert all_cases == sorted(all_cases, reverse=True)
    assert billed == sorted(billed, reverse=True)


def test_empty_window_gives_zero_funnel_and_empty_tables(spark):
    wh = funnel_warehouse(spark)
    empty = C.CohortCriteria(start="1990-01-01", end="1990-01-31", registry="CLINI")
    built = extract.extract_tables(wh, empty)
    sample = built["temp_sample"].collect()
    assert len(sample) == 1 and all(v == 0 for v in sample[0])
    for name, df in built.items():
        if name != "temp_sample":
            assert df.count() == 0, name
