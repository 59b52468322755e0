"""Study tables built from a cohort and the facts.

Every builder takes the cohort rows (``study_cohort`` output: one row per encounter and patient)
and the fact table, and returns a lazy DataFrame:

* :func:`encounter_table` - the wide encounter table, one row per cohort row, with the chosen
  column blocks (one fact scan and one aggregation for all blocks together);
* :func:`emergency_diagnoses`, :func:`billing_diagnoses`, :func:`department_stays`,
  :func:`billing_procedures` - child tables, one row per anchor fact;
* :func:`billing_cases` - one row per billed case with its billing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import age_band, code_suffix, generalize_postcode
from ..operators.children import anchors_with_siblings, cohort_encounters, facts_of_cohort
from ..operators.pivot import Attribute, any_of, pivot_facts
from ..operators.skew import shuffled
from .catalog import ANCHOR, BILLING, EMERGENCY, ENCOUNTER_BLOCKS, Catalog, encounter_attributes, fact_columns


KEYS = ("encounter_num", "patient_num")


def _block_columns(catalog: Catalog, block: str) -> list[str]:
    names = [a.name for a in catalog.block(block)]
    if block == "demographics":
        return ["geschlecht", "aufnahme_ts", "entlassung_ts", "altersgruppe", *names, "plz_kurz"]
    return names


def encounter_table(
    cohort: DataFrame,
    facts: DataFrame,
    catalog: Catalog,
    blocks: Sequence[str] | None = None,
) -> DataFrame:
    """Wide encounter table: one row per cohort row, i.e. per distinct (encounter_num, patient_num).

    Facts match on ``encounter_num`` alone. All attributes of the chosen ``blocks`` (default all)
    are pivoted in one filtered fact scan and one aggregation on ``encounter_num``. The facts are
    semi-joined to the cohort's encounters first, which cuts the aggregated rows to the window's
    (a quarter of a four-year warehouse, measured 3x faster than aggregating every encounter). Where that
    join shuffles, the days of an encounter go to different tasks, each of which reduces its facts to partial
    winners before the last shuffle, so one very large encounter does not land whole in one task.
    """
    chosen = tuple(ENCOUNTER_BLOCKS if blocks is None else [b for b in ENCOUNTER_BLOCKS if b in set(blocks)])
    attributes = encounter_attributes(catalog, chosen)
    rows = cohort.select(
        *KEYS,
        F.col("gender").alias("geschlecht"),
        F.col("admission_date").alias("aufnahme_ts"),
        F.col("discharge_date").alias("entlassung_ts"),
        age_band("age_in_years").alias("altersgruppe"),
    )
    if attributes:
        selector = any_of([a.when for a in attributes])
        wide = pivot_facts(facts_of_cohort(facts, cohort, selector), ["encounter_num"], attributes, prefilter=False)
        rows = rows.join(shuffled(wide), "encounter_num", "left")
    if "demographics" in chosen:
        rows = rows.withColumn("plz_kurz", generalize_postcode("plz"))
    columns = list(KEYS)
    for block in chosen:
        columns += _block_columns(catalog, block)
    return rows.select(*columns)


def encounter_block(cohort: DataFrame, facts: DataFrame, block: str, catalog: Catalog) -> DataFrame:
    """One column block of the encounter table, keyed by encounter and patient."""
    return encounter_table(cohort, facts, catalog, [block])


def emergency_diagnoses(cohort: DataFrame, facts: DataFrame, catalog: Catalog) -> DataFrame:
    """Emergency diagnoses: one row per distinct (encounter, instance, code) of the cohort's
    ``ICD10GM:%`` anchors of provider ``@``, with leading-diagnosis flag and qualifier.

    Anchors and qualifier siblings are reduced together in one aggregation on the instance key.
    """
    concept, modifier, provider = fact_columns()
    diag = catalog.code("DIAG:")
    family = facts_of_cohort(facts, cohort, concept.startswith("ICD10GM:") & (provider == EMERGENCY))
    leading = modifier == catalog.code("DIAG:F")
    other = modifier.startswith(diag) & ~leading
    return (
        family.groupBy("encounter_num", "instance_num", code_suffix(concept, 9).alias("icd_code"))
        .agg(
            F.bool_or(modifier == ANCHOR).alias("is_anchor"),
            F.max(F.when(leading, F.lit("f"))).alias("diagnose_fuehrend"),
            F.max(F.when(other, code_suffix(modifier, len(diag) + 1))).alias("diagnose_zusatz"),
        )
        .filter(F.col("is_anchor"))
        .select("encounter_num", "icd_code", "diagnose_fuehrend", "diagnose_zusatz")
    )


def billing_diagnoses(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Billing diagnoses: one row per ``ICD10GM:%`` anchor of provider ``P21`` and per cohort row,
    with type, primary-diagnosis link, catalogue version, certainty and side from siblings of the
    same instance and code. Secondary certainty and side are copies where the link is non-empty."""
    concept, modifier, provider = fact_columns()
    start = F.col("start_date")
    value_rank = (start,)
    family = facts_of_cohort(facts, cohort, concept.startswith("ICD10GM:") & (provider == BILLING))
    text = F.col("tval_char")
    attrs = [
        Attribute("diagnoseart", modifier == "diagType", text, value_rank),
        Attribute("zugehörige_hd", modifier == "sdFrom", code_suffix(text, 9), value_rank),
        Attribute("icd_version", modifier == "cdVersion", F.col("nval_num").cast("string"), (start, F.col("nval_num"))),
        Attribute("icd_diagnosesicherheit", modifier == "certainty", text, value_rank),
        Attribute("icd_lokalisierung", modifier == "localisation", text, value_rank),
    ]
    rows = anchors_with_siblings(family, cohort, modifier == ANCHOR, {"icd_code": code_suffix(concept, 9)}, attrs)
    linked = F.col("zugehörige_hd").isNotNull() & (F.col("zugehörige_hd") != "")
    return rows.select(
        "encounter_num",
        "icd_code",
        "diagnoseart",
        "zugehörige_hd",
        "icd_version",
        "icd_diagnosesicherheit",
        "icd_lokalisierung",
        F.when(linked, F.col("icd_diagnosesicherheit")).alias("sekundär_diagnosesicherheit"),
        F.when(linked, F.col("icd_lokalisierung")).alias("sekundär_lokalisierung"),
    )


def department_stays(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Hospital department stays: one row per ``P21:DEP%`` anchor and per cohort row; start, end and
    intensive-care flag from facts of the same instance (the code is not compared). Stays without a
    start are dropped."""
    concept, modifier, provider = fact_columns()
    start = F.col("start_date")
    value_rank = (start,)
    family = facts_of_cohort(facts, cohort, concept.startswith("P21:DEP") & (provider == BILLING))
    everything = F.lit(True)
    attrs = [
        Attribute("fab_aufnahmedatum", everything, start, value_rank),
        Attribute("fab_entlassungsdatum", everything, F.col("end_date"), value_rank),
        Attribute(
            "intensivbett",
            everything,
            F.when(code_suffix(concept, 9) == "CC", F.lit("Y")).otherwise(F.lit("N")),
            value_rank,
        ),
    ]
    rows = anchors_with_siblings(family, cohort, modifier == ANCHOR, {"fab_fachabteilung": F.col("tval_char")}, [], attrs)
    return rows.filter(F.col("fab_aufnahmedatum").isNotNull()).select(
        "encounter_num", "fab_fachabteilung", "fab_aufnahmedatum", "fab_entlassungsdatum", "intensivbett"
    )


def billing_procedures(cohort: DataFrame, facts: DataFrame) -> DataFrame:
    """Billed procedures: one row per ``OPS%`` anchor of provider ``P21`` and per cohort row, with
    date and catalogue version from the instance and side from the same instance and code."""
    concept, modifier, provider = fact_columns()
    start = F.col("start_date")
    value_rank = (start,)
    family = facts_of_cohort(facts, cohort, concept.startswith("OPS") & (provider == BILLING))
    instance_attrs = [
        Attribute("ops_datum", F.lit(True), start, value_rank),
        Attribute("ops_version", modifier == "cdVersion", F.col("nval_num"), value_rank),
    ]
    side = [Attribute("ops_lokalisation", concept.startswith("OPS:") & (modifier == "localisation"), F.col("tval_char"), value_rank)]
    rows = anchors_with_siblings(family, cohort, modifier == ANCHOR, {"ops_code": code_suffix(concept, 5)}, side, instance_attrs)
    return rows.select("encounter_num", "ops_code", "ops_datum", "ops_version", "ops_lokalisation")


def billing_cases(cohort: DataFrame, facts: DataFrame, catalog: Catalog) -> DataFrame:
    """Billed cases: one row per cohort encounter that has a billing admission date, with insurer,
    birth year, sex, postcode, admission, merge, intensive care, discharge, ventilation and
    pre-/post-inpatient treatment data from its ``P21`` facts."""
    attributes = catalog.billing_case()
    selector = any_of([a.when for a in attributes])
    wide = pivot_facts(facts_of_cohort(facts, cohort, selector), ["encounter_num"], attributes, prefilter=False)
    encounters = cohort_encounters(cohort)
    return (
        encounters.join(shuffled(wide), "encounter_num", "inner")
        .filter(F.col("aufnahmedatum").isNotNull())
        .select("encounter_num", *[a.name for a in attributes])
    )


def order_encounters(df: DataFrame) -> DataFrame:
    """A study table sorted by ``encounter_num``, for exports that need a stable row order; a
    range-partitioned global sort, so it stays distributed."""
    return df.orderBy("encounter_num")
