"""Changing a published study extract without building it anew.

Every row of the study tables, and every case in the attrition funnel, depends on the facts of one encounter
alone. So a change replaces the rows of the encounters that it touches and adds up the funnel again from theirs:

* :func:`apply_withdrawals` takes cases out whose consent was withdrawn after publication;
* :func:`update_study_extract` brings the tables up to a later import cutoff.

Both write the eight tables as a new run and publish it with one marker, so readers switch to all of them at
once. A stopped change goes on with the first table that it had not written.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators.children import facts_of_cohort
from ..operators.skew import shuffled
from ..session import scratch_path
from ..sources import files
from ..sources.warehouse import Warehouse
from . import extract
from .catalog import Catalog
from .extract import CASES, COMPLETE, EXTRACT_TABLES

SAMPLE = "temp_sample"


def _current(spark: SparkSession, target: str, criteria: C.CohortCriteria) -> tuple[str, dict, dict[str, DataFrame]]:
    """The published run of the window: its folder, what its marker says, and its tables."""
    tables = extract.read_study_extract(spark, target, criteria.start, criteria.end)
    run = extract.latest_complete_run(spark, target, criteria.start, criteria.end)
    return run, json.loads(files.read_text(spark, f"{run}/{COMPLETE}")), tables


def _next_run(spark: SparkSession, wh: Warehouse, criteria: C.CohortCriteria, target: str, features, change: str) -> str:
    return extract._open_run(spark, target.rstrip("/"), extract._run_key(criteria, features, change, extract.source_state(wh)))


def _recounted(sample: DataFrame, before: DataFrame, after: DataFrame, registry: str) -> DataFrame:
    """The funnel row once the flagged rows ``before`` have given way to ``after``."""
    old, less, more = (df.first() for df in (sample, C.attrition_funnel(before, registry), C.attrition_funnel(after, registry)))
    return sample.sparkSession.createDataFrame([tuple(old[c] - less[c] + more[c] for c in sample.columns)], sample.schema)


def apply_withdrawals(spark: SparkSession, wh: Warehouse, criteria: C.CohortCriteria, target: str) -> DataFrame:
    """Remove every case that the consent list of ``wh`` now excludes from the published tables of the window.

    Returns ``table_name``, ``rows_before``, ``rows_after`` and ``rows_removed``. All other rows stay as they are;
    if no published case is excluded, nothing is written. The replaced run still holds the withdrawn cases: it is
    removed if this process wrote it, else :func:`superseded_runs` lists it for whoever keeps the folder.
    """
    run, about, tables = _current(spark, target, criteria)
    cases = spark.read.parquet(f"{run}/{CASES}")
    listed_cases, listed_patients = C.consent_hits(wh, criteria)
    by_case = cases.join(listed_cases, "encounter_num", "left_semi")
    withdrawn = by_case.union(cases.join(listed_patients, "patient_num", "left_semi").select(*cases.columns)).select("encounter_num").distinct()
    noted = scratch_path(spark, "withdrawn")
    withdrawn.write.parquet(noted)
    withdrawn = shuffled(spark.read.parquet(noted))
    before = {name: about["rows"][name] for name in EXTRACT_TABLES}
    after = before
    if not withdrawn.isEmpty():
        new = _next_run(spark, wh, criteria, target, about["features"], f"withdrawals from {run}")
        left = {name: df.join(withdrawn, "encounter_num", "left_anti") for name, df in tables.items() if name != SAMPLE}
        gone = cases.join(withdrawn, "encounter_num", "left_semi")
        barred = gone.withColumns({step: F.lit(False) for step in C.STEP_FLAGS[1:]})  # they still count as cases of the window
        extract._stage(spark, cases.join(withdrawn, "encounter_num", "left_anti"), f"{new}/{CASES}")
        after = extract._write_all(spark, new, {**left, SAMPLE: _recounted(tables[SAMPLE], gone, barred, criteria.registry)})
        extract._publish(spark, new, about, after)
        if run in extract._written:
            files.remove_own(spark, run)
    files.remove_own(spark, noted)
    rows = [(name, before[name], after[name], before[name] - after[name]) for name in EXTRACT_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint")


def superseded_runs(spark: SparkSession, target: str) -> list[str]:
    """Published runs below ``target`` that a later publication of the same window has replaced."""
    target, newest, runs = target.rstrip("/"), {}, []
    for name in files.list_children(spark, target):
        if name.startswith("run-") and (marker := files.read_text(spark, f"{target}/{name}/{COMPLETE}")):
            about = json.loads(marker)
            runs.append((tuple(about["window"]), about["at"], f"{target}/{name}"))
            newest[runs[-1][0]] = max(about["at"], newest.get(runs[-1][0], 0))
    return [run for window, at, run in runs if at < newest[window]]


def update_study_extract(spark: SparkSession, wh: Warehouse, criteria: C.CohortCriteria, target: str, cutoff: C.DateLike) -> DataFrame:
    """Bring the published tables of the window up to a later import ``cutoff``.

    Only encounters with facts imported since the last cutoff are computed again; patients, visits, pseudonyms and
    the consent list are taken to be those of the last publication. Returns ``table_name``, ``rows_before``,
    ``rows_after``, ``rows_added`` and ``rows_removed``, which compare whole rows and count copies.
    :func:`read_changes` gives the rows themselves.
    """
    run, about, tables = _current(spark, target, criteria)
    since, features = about["cutoff"], about["features"]
    if since is None:
        raise ValueError("the published extract has no import cutoff to start from")
    if not spark.range(1).select(C.as_timestamp(since) < C.as_timestamp(cutoff)).first()[0]:
        rows = [(name, about["rows"][name], about["rows"][name], 0, 0) for name in EXTRACT_TABLES]
        return spark.createDataFrame(rows, CHANGE_COUNTS)
    new = _next_run(spark, wh, criteria, target, features, f"{run} up to {cutoff}")
    stage = lambda df, name: extract._stage(spark, df, f"{new}/_staging/{name}")

    late = extract.facts_up_to(wh.facts, cutoff).where(F.col("import_date") > C.as_timestamp(since))
    window = C.visits_in_window(wh.visits, criteria.start, criteria.end).select("encounter_num")
    touched = shuffled(stage(late.select("encounter_num").distinct().join(shuffled(window), "encounter_num", "left_semi"), "touched"))
    facts = stage(facts_of_cohort(extract.facts_up_to(wh.facts, cutoff), touched, F.lit(True)), "facts")
    earlier = C.flag_cohort(wh.with_facts(extract.facts_up_to(facts, since)), criteria)
    flagged = stage(C.flag_cohort(wh.with_facts(facts), criteria), "flagged")
    built = extract.build_tables(flagged, facts, Catalog(criteria.registry), features)
    built[SAMPLE] = _recounted(tables[SAMPLE], earlier, flagged, criteria.registry)

    def change(name: str) -> tuple[str, int, int]:
        now = stage(built[name], name)
        then = tables[name] if name == SAMPLE else tables[name].join(touched, "encounter_num", "left_semi")
        added = extract._stage(spark, now.exceptAll(then), f"{new}/_changes/{name}/added")
        removed = extract._stage(spark, then.exceptAll(now), f"{new}/_changes/{name}/removed")
        return name, added.count(), removed.count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        changes = list(pool.map(change, EXTRACT_TABLES))
    replaced = lambda old, rows: old.join(touched, "encounter_num", "left_anti").unionByName(rows)
    merged = {name: stage(built[name], name) if name == SAMPLE else replaced(tables[name], stage(built[name], name)) for name in EXTRACT_TABLES}
    extract._stage(spark, replaced(spark.read.parquet(f"{run}/{CASES}"), extract.consenting_cases(flagged)), f"{new}/{CASES}")
    after = extract._write_all(spark, new, merged)
    extract._publish(spark, new, {**about, "cutoff": str(cutoff)}, after)
    files.remove_own(spark, f"{new}/_staging")
    return spark.createDataFrame([(name, about["rows"][name], after[name], more, less) for name, more, less in changes], CHANGE_COUNTS)


CHANGE_COUNTS = "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint"


def read_changes(spark: SparkSession, target: str, start: C.DateLike, end: C.DateLike) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Added and removed rows of each table in the last update of the window's extract, for keeping a copy current."""
    run = extract.latest_complete_run(spark, target, start, end)
    return {name: tuple(spark.read.parquet(f"{run}/_changes/{name}/{kind}") for kind in ("added", "removed")) for name in EXTRACT_TABLES}
