"""The study extract: eight named tables of one admission window, written from one cohort.

``write_study_extract`` runs in stages, each a table committed below a run folder:

1. the flagged base cohort (every exclusion flag, one pass over the facts);
2. the cohort's facts: the fact rows of cohort encounters that any table selects, so every later
   table reads this subset instead of scanning the whole fact table again;
3. the eight tables, built from (1) and (2).

Written stages cut the lineage, so a lost executor recomputes from the last written table, not
from the raw facts; a stopped run resumes at the first stage without a commit marker. A run is
published by writing a ``_COMPLETE`` marker last; :func:`read_study_extract` only reads complete
runs, so readers never see tables of two runs mixed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators.children import facts_of_cohort
from ..operators.pivot import any_of
from ..sources import files
from ..sources.warehouse import Warehouse
from . import tables
from .catalog import BILLING, EMERGENCY, ENCOUNTER_BLOCKS, Catalog, encounter_attributes, fact_columns

#: Table names of the extract, in the order they are written.
EXTRACT_TABLES = (
    "temp_joindata",
    "temp_sample",
    "temp_encounter_data",
    "temp_diagnoses",
    "temp_icd",
    "temp_fall",
    "temp_fab",
    "temp_ops",
)

COMPLETE = "_COMPLETE"
#: Beside the tables of a run: cases that pass the consent step, with their flags, so that later changes can
#: recount the funnel without the facts.
CASES = "_cases"
#: Runs written by this process, which it may therefore remove.
_written: set[str] = set()


def extract_selector(catalog: Catalog, blocks: Sequence[str] | None) -> F.Column:
    """OR of every fact selector the extract tables use."""
    concept, _, provider = fact_columns()
    predicates = [a.when for a in encounter_attributes(catalog, blocks)]
    predicates += [a.when for a in catalog.billing_case()]
    predicates += [
        concept.startswith("ICD10GM:") & provider.isin(EMERGENCY, BILLING),
        concept.startswith("P21:DEP") & (provider == BILLING),
        concept.startswith("OPS") & (provider == BILLING),
    ]
    return any_of(predicates)


def build_tables(
    flagged: DataFrame,
    cohort_facts: DataFrame,
    catalog: Catalog,
    features: Sequence[str] | None,
) -> dict[str, DataFrame]:
    """The eight extract tables from a flagged cohort and the cohort's facts."""
    cohort = C.study_cohort_of(flagged)
    return {
        "temp_joindata": cohort,
        "temp_sample": C.attrition_funnel(flagged, catalog.registry),
        "temp_encounter_data": tables.encounter_table(cohort, cohort_facts, catalog, features),
        "temp_diagnoses": tables.emergency_diagnoses(cohort, cohort_facts, catalog),
        "temp_icd": tables.billing_diagnoses(cohort, cohort_facts),
        "temp_fall": tables.billing_cases(cohort, cohort_facts, catalog),
        "temp_fab": tables.department_stays(cohort, cohort_facts),
        "temp_ops": tables.billing_procedures(cohort, cohort_facts),
    }


def extract_tables(
    wh: Warehouse,
    criteria: C.CohortCriteria,
    features: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """The eight tables as lazy DataFrames over one cohort, without writing anything."""
    catalog = Catalog(criteria.registry)
    flagged = C.flag_cohort(wh, criteria)
    cohort = C.study_cohort_of(flagged)
    cohort_facts = facts_of_cohort(wh.facts, cohort, extract_selector(catalog, features))
    return build_tables(flagged, cohort_facts, catalog, features)


def source_state(wh: Warehouse) -> str:
    """A fingerprint of the files behind a warehouse: their paths, lengths and times of change. Spark lists the folders
    in parallel and adds the files up; none is opened."""
    listed = set()
    for df in wh.by_name().values():
        folders: dict[str, list[str]] = {}
        for path in df.inputFiles():
            folders.setdefault(path.rsplit("/", 1)[0], []).append(path)
        listed |= {paths[0] if len(paths) == 1 else folder for folder, paths in folders.items()}
    if not listed:
        return ""
    found = wh.facts.sparkSession.read.format("binaryFile").load(sorted(listed))
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return ":".join(map(str, found.agg(F.count("*"), F.sum(file)).first()))


def _run_key(criteria: C.CohortCriteria, features: Sequence[str] | None, tag: str, source: str) -> str:
    spec = {
        "source": source,
        "start": str(criteria.start),
        "end": str(criteria.end),
        "registry": criteria.registry,
        "features": sorted(features) if features is not None else None,
        "tag": tag,
    }
    return hashlib.sha1(json.dumps(spec, sort_keys=True).encode()).hexdigest()[:12]


def _open_run(spark: SparkSession, target: str, key: str) -> str:
    """Resume the newest unfinished run of the same parameters, or start a new one."""
    runs = [r for r in files.list_children(spark, target) if r.startswith("run-") and r.endswith(key)]
    for run in reversed(runs):
        if not files.exists(spark, f"{target}/{run}/{COMPLETE}"):
            return f"{target}/{run}"
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target}/run-{stamp}-{key}"


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier attempt committed it; return the written table."""
    if not files.is_complete_table(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_study_extract(
    spark: SparkSession,
    wh: Warehouse,
    criteria: C.CohortCriteria,
    target: str,
    features: Sequence[str] | None = None,
    cutoff: C.DateLike | None = None,
) -> DataFrame:
    """Build and write the eight tables below ``target``; returns (table_name, row_count).

    ``features`` picks encounter column blocks (default all). With ``cutoff`` only facts imported up
    to then count.
    """
    unknown = set(features or ()) - set(ENCOUNTER_BLOCKS)
    if unknown:
        raise ValueError(f"unknown encounter blocks {sorted(unknown)}")
    catalog = Catalog(criteria.registry)
    target = target.rstrip("/")
    tag = "" if cutoff is None else f"cutoff={cutoff}"
    run = _open_run(spark, target, _run_key(criteria, features, tag, source_state(wh)))
    staging = f"{run}/_staging"
    if cutoff is not None:
        wh = wh.with_facts(facts_up_to(wh.facts, cutoff))

    flagged = _stage(spark, C.flag_cohort(wh, criteria), f"{staging}/flagged")
    cohort = C.study_cohort_of(flagged)
    cohort_facts = _stage(
        spark,
        facts_of_cohort(wh.facts, cohort, extract_selector(catalog, features)),
        f"{staging}/cohort_facts",
    )
    built = build_tables(flagged, cohort_facts, catalog, features)

    _stage(spark, consenting_cases(flagged), f"{run}/{CASES}")
    counts = _write_all(spark, run, built)
    _publish(spark, run, {"window": _window(criteria.start, criteria.end), "features": features and list(features), "cutoff": cutoff and str(cutoff)}, counts)
    files.remove_own(spark, staging)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def consenting_cases(flagged: DataFrame) -> DataFrame:
    """The flagged rows that pass the consent step, with what the funnel needs."""
    return flagged.where("passes_consent").select("encounter_num", "patient_num", "p21_aufnahmedatum", *C.STEP_FLAGS)


def _write_all(spark: SparkSession, run: str, built: dict[str, DataFrame], max_concurrent_writes: int = 4) -> dict[str, int]:
    """Write the eight tables of a run as concurrent jobs, which the cluster's scheduler interleaves."""
    with ThreadPoolExecutor(max_workers=max_concurrent_writes) as pool:
        return dict(zip(built, pool.map(lambda name: _stage(spark, built[name], f"{run}/{name}").count(), built), strict=True))


def _publish(spark: SparkSession, run: str, about: dict, counts: dict[str, int]) -> None:
    """Make a run's tables the current ones of their window, all at once."""
    files.write_text(spark, f"{run}/{COMPLETE}", json.dumps({**about, "at": time.time_ns(), "rows": counts}))
    _written.add(run)


def _window(start: C.DateLike, end: C.DateLike) -> list[str]:
    """A window's bounds as text; a date and its midnight are the same bound."""
    return [str(d).replace("T", " ").removesuffix(" 00:00:00") for d in (start, end)]


def latest_complete_run(spark: SparkSession, target: str, start: C.DateLike | None = None, end: C.DateLike | None = None) -> str | None:
    """The run below ``target`` that was published last, of the given window if there is one."""
    target, found = target.rstrip("/"), []
    for run in files.list_children(spark, target):
        if run.startswith("run-") and (marker := files.read_text(spark, f"{target}/{run}/{COMPLETE}")):
            published = json.loads(marker)
            if start is None or published["window"] == _window(start, end):
                found.append((published["at"], f"{target}/{run}"))
    return max(found)[1] if found else None


def read_study_extract(spark: SparkSession, target: str, start: C.DateLike | None = None, end: C.DateLike | None = None) -> dict[str, DataFrame]:
    """The eight tables of the window from ``start`` to ``end``, as published last below ``target``;
    without a window, those of the run published last. A window never published is an error."""
    if (start is None) != (end is None):
        raise ValueError("give both bounds of the window or none")
    run = latest_complete_run(spark, target, start, end)
    if run is None:
        raise FileNotFoundError(f"no complete study extract of {start or 'any window'} below {target}")
    return {name: spark.read.parquet(f"{run}/{name}") for name in EXTRACT_TABLES}


def facts_up_to(facts: DataFrame, cutoff: C.DateLike) -> DataFrame:
    """Facts imported at or before ``cutoff``; facts without an import date count."""
    imported = F.col("import_date")
    return facts.filter(imported.isNull() | (imported <= C.as_timestamp(cutoff)))


def refresh_study_extract(
    spark: SparkSession,
    wh: Warehouse,
    criteria: C.CohortCriteria,
    target: str,
    cutoff: C.DateLike,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Re-run the extract over facts imported up to ``cutoff`` and publish it as the newest run.

    Running twice with the same cutoff gives the same tables; a stopped run resumes where it
    stopped; readers switch to the new tables only once all eight are written.
    """
    return write_study_extract(spark, wh, criteria, target, features, cutoff)
