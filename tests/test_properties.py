"""Laws that hold for any input: row counts, repartitioning, monotone funnels, no excluded case."""

from pyspark.sql import functions as F

from wardflow.operators import cohort as C
from wardflow.plans import quality, tables
from wardflow.plans.catalog import Catalog
from wardflow.plans.study import criteria
from wardflow.sources.warehouse import read_warehouse, registry_of


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_results_survive_repartitioning(spark, odd):
    wh = read_warehouse(spark, odd)
    shuffled = wh.with_facts(wh.facts.repartition(7, F.rand(3)))
    cohort = C.study_cohort_of(C.flag_cohort(wh, criteria(wh)))
    assert rows(tables.encounter_table(cohort, wh.facts, Catalog(registry_of(wh)))) == rows(tables.encounter_table(cohort, shuffled.facts, Catalog(registry_of(wh))))
    assert rows(quality.latest_fact_per_concept(wh.facts)) == rows(quality.latest_fact_per_concept(shuffled.facts))


def test_pivot_keeps_cohort_rows_and_funnel_never_rises(spark, odd):
    wh = read_warehouse(spark, odd)
    flagged = C.flag_cohort(wh, criteria(wh))
    cohort = C.study_cohort_of(flagged)
    assert tables.encounter_table(cohort, wh.facts, Catalog(registry_of(wh))).count() == cohort.count()
    funnel = C.attrition_funnel(flagged, registry_of(wh)).collect()[0]
    all_cases = [funnel[i] for i in (0, 2, 4, 6, 8, 10)]
    assert all_cases == sorted(all_cases, reverse=True)


def test_no_excluded_case_reaches_a_child_table(spark, odd):
    wh = read_warehouse(spark, odd)
    flagged = C.flag_cohort(wh, criteria(wh))
    excluded = {r.encounter_num for r in flagged.filter(~F.col("passes_code_sets")).collect()}
    kept = {r.encounter_num for r in flagged.filter(F.col("passes_code_sets")).collect()}
    cohort = C.study_cohort_of(flagged)
    emergency = lambda c, f: tables.emergency_diagnoses(c, f, Catalog(registry_of(wh)))
    for build in (emergency, tables.billing_diagnoses, tables.department_stays, tables.billing_procedures):
        seen = {r.encounter_num for r in build(cohort, wh.facts).select("encounter_num").collect()}
        assert seen <= kept and not (seen & (excluded - kept))


def test_quarantine_plus_clean_rows_equal_the_input(spark, odd):
    wh = read_warehouse(spark, odd)
    clean = quality.clean_facts(wh)
    quarantined = quality.fact_quarantine(wh).drop("reasons")
    assert clean.count() + quarantined.count() == wh.facts.count()
    assert clean.count() == clean.distinct().count()
