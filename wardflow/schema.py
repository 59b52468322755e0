"""Declared schemas of the warehouse tables.

The warehouse is an i2b2-style star schema: one long entity-attribute-value fact table
(``observation_fact``), patient and visit dimensions, two pseudonym mappings and a consent list.
Times are timestamps without zone, numeric values ``decimal(18,5)`` (so 37.6 never becomes 38),
keys ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
NUM = T.DecimalType(18, 5)

OBSERVATION_FACT = T.StructType(
    [
        T.StructField("encounter_num", T.LongType()),
        T.StructField("patient_num", T.LongType()),
        T.StructField("concept_cd", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("modifier_cd", T.StringType()),
        T.StructField("instance_num", T.LongType()),
        T.StructField("start_date", TS),
        T.StructField("end_date", TS),
        T.StructField("nval_num", NUM),
        T.StructField("tval_char", T.StringType()),
        T.StructField("units_cd", T.StringType()),
        T.StructField("import_date", TS),
    ]
)

PATIENT_DIMENSION = T.StructType(
    [
        T.StructField("patient_num", T.LongType()),
        T.StructField("birth_date", TS),
        T.StructField("sex_cd", T.StringType()),
    ]
)

VISIT_DIMENSION = T.StructType(
    [
        T.StructField("encounter_num", T.LongType()),
        T.StructField("start_date", TS),
        T.StructField("end_date", TS),
    ]
)

PATIENT_MAPPING = T.StructType(
    [
        T.StructField("patient_num", T.LongType()),
        T.StructField("patient_ide", T.StringType()),
        T.StructField("patient_ide_source", T.StringType()),
    ]
)

ENCOUNTER_MAPPING = T.StructType(
    [
        T.StructField("encounter_num", T.LongType()),
        T.StructField("encounter_ide", T.StringType()),
        T.StructField("encounter_ide_source", T.StringType()),
    ]
)

OPTINOUT_PATIENTS = T.StructType(
    [
        T.StructField("study_id", T.StringType()),
        T.StructField("optinout", T.StringType()),
        T.StructField("pat_ref", T.StringType()),
        T.StructField("pat_psn", T.StringType()),
        T.StructField("create_date", TS),
    ]
)

#: Table name -> declared schema, in load order.
SCHEMAS: dict[str, T.StructType] = {
    "observation_fact": OBSERVATION_FACT,
    "patient_dimension": PATIENT_DIMENSION,
    "visit_dimension": VISIT_DIMENSION,
    "patient_mapping": PATIENT_MAPPING,
    "encounter_mapping": ENCOUNTER_MAPPING,
    "optinout_patients": OPTINOUT_PATIENTS,
}

#: Columns that must be non-NULL for a row to be usable, per table.
MANDATORY: dict[str, tuple[str, ...]] = {
    "observation_fact": (
        "encounter_num",
        "patient_num",
        "concept_cd",
        "provider_id",
        "modifier_cd",
        "instance_num",
    ),
    "patient_dimension": ("patient_num",),
    "visit_dimension": ("encounter_num",),
    "patient_mapping": ("patient_num", "patient_ide", "patient_ide_source"),
    "encounter_mapping": ("encounter_num", "encounter_ide", "encounter_ide_source"),
    "optinout_patients": (),
}

FACT_COLUMNS: tuple[str, ...] = tuple(f.name for f in OBSERVATION_FACT.fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, casting only where the stored type differs.

    Values are never trimmed, recased or rounded; a cast only widens or re-labels the type. A
    missing column is an error.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    if missing := [f.name for f in schema.fields if f.name not in present]:
        raise ValueError(f"the table lacks the columns {missing}")
    columns = []
    for field in schema.fields:
        if present[field.name] != field.dataType:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.col(field.name))
    return df.select(*columns)
