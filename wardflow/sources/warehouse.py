"""Reading the warehouse tables, and loading them into validated typed tables.

A :class:`Warehouse` bundles the six input DataFrames. Every job in the library takes one, so the
same code runs over parquet exports, over typed tables written by :func:`load_warehouse`, or over
a JDBC source read with :func:`read_jdbc_table`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import MANDATORY, SCHEMAS, conform


@dataclass(frozen=True)
class Warehouse:
    """The six tables of the emergency-department star schema."""

    facts: DataFrame
    patients: DataFrame
    visits: DataFrame
    patient_map: DataFrame
    encounter_map: DataFrame
    consent: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "observation_fact": self.facts,
            "patient_dimension": self.patients,
            "visit_dimension": self.visits,
            "patient_mapping": self.patient_map,
            "encounter_mapping": self.encounter_map,
            "optinout_patients": self.consent,
        }

    def with_facts(self, facts: DataFrame) -> "Warehouse":
        """The same warehouse with another fact table (e.g. restricted to an import cutoff)."""
        return replace(self, facts=facts)

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> "Warehouse":
        return Warehouse(
            facts=tables["observation_fact"],
            patients=tables["patient_dimension"],
            visits=tables["visit_dimension"],
            patient_map=tables["patient_mapping"],
            encounter_map=tables["encounter_mapping"],
            consent=tables["optinout_patients"],
        )


def table_path(location: str, name: str, suffix: str = ".parquet") -> str:
    return f"{location.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one warehouse table and conform it to its declared schema."""
    suffix = ".parquet" if fmt == "parquet" else ""
    df = spark.read.format(fmt).load(table_path(location, name, suffix))
    return conform(df, SCHEMAS[name])


def read_warehouse(spark: SparkSession, location: str, fmt: str = "parquet") -> Warehouse:
    """Read the six tables stored as ``<location>/<name>.parquet`` with declared types."""
    return Warehouse.from_tables({name: read_table(spark, location, name, fmt) for name in SCHEMAS})


#: Identifier source of the hospital itself in the pseudonym mapping; the other one is the registry.
HOSPITAL_IDS = "HIVE"


def registry_of(wh: Warehouse, registry: str | None = None) -> str:
    """The code of the registry whose concepts and pseudonyms the warehouse uses: ``registry`` if given,
    else the only identifier source of ``patient_mapping`` besides the hospital's."""
    if registry:
        return registry
    sources = wh.patient_map.select("patient_ide_source").where(F.col("patient_ide_source") != HOSPITAL_IDS).distinct().limit(2).collect()
    if len(sources) != 1:
        raise ValueError("patient_mapping must name exactly one registry; pass its code as registry")
    return sources[0][0]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one warehouse table over JDBC, optionally split into parallel range reads.

    ``partition_column`` should be a key (``encounter_num`` for facts) so that each executor reads
    its own slice of the source instead of one connection streaming the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, SCHEMAS[name])


def mandatory_ok(name: str) -> F.Column:
    """True where every mandatory column of table ``name`` is non-NULL."""
    cond = F.lit(True)
    for column in MANDATORY[name]:
        cond = cond & F.col(column).isNotNull()
    return cond


def load_warehouse(
    spark: SparkSession,
    source: Warehouse,
    target: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Validate the six tables and write them as typed tables below ``target``.

    Accepted rows (every mandatory column non-NULL) go to ``<target>/<name>``; rejected rows go to
    ``<target>/_quarantine/<name>``. Both writes replace earlier contents, so a rerun gives the same
    tables. Nothing is deduplicated or altered. Returns one row per table with
    ``rows_read``, counted in the source, and ``rows_written`` and ``rows_rejected``, counted in the written tables;
    a lost row would show as a difference.
    """
    results = []
    for name, df in source.by_name().items():
        typed = conform(df, SCHEMAS[name])
        ok = mandatory_ok(name)
        accepted_path = f"{target.rstrip('/')}/{name}"
        rejected_path = f"{target.rstrip('/')}/_quarantine/{name}"
        typed.filter(ok).write.mode("overwrite").format(fmt).save(accepted_path)
        typed.filter(~ok).write.mode("overwrite").format(fmt).save(rejected_path)
        written = spark.read.format(fmt).load(accepted_path).count()
        rejected = spark.read.format(fmt).load(rejected_path).count()
        results.append((name, df.count(), written, rejected))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"
    )


def read_loaded_warehouse(spark: SparkSession, target: str, fmt: str = "parquet") -> Warehouse:
    """Read the typed tables that :func:`load_warehouse` wrote."""
    return Warehouse.from_tables(
        {
            name: conform(spark.read.format(fmt).load(f"{target.rstrip('/')}/{name}"), schema)
            for name, schema in SCHEMAS.items()
        }
    )
