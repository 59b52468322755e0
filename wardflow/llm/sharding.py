"""Dealing documents into shards of near-equal size, keeping equal texts together.

Longest-processing-time scheduling: groups go, largest first, to the shard with the least load, which a
heap yields. Groups above a small share of the corpus are scheduled one by one. The many smaller groups
are gathered into bundles by a hash of their text; bundles come in three sizes so that the last ones
level the shards. The schedule thus has a bounded number of entries for any corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table
from .common import number_rows, read_table, whole_text

#: Groups with more than one part in so many of all bytes are scheduled by themselves: fewer than this.
SINGLE_SHARE = 16_384
#: Bundles of each of the three sizes.
BUNDLES = 4_096


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Largest first to the least-loaded shard; ties go to the lower name and the lower shard."""
    heap, out = [(0, s) for s in range(shards)], {}
    for name, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[name] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (position in the shard, gapless from 0).

    Rows with equal texts share a shard, NULL counting as the empty text. Repeated rows each get a slot.
    Other columns are ignored; an empty table stays empty.
    """
    spark = docs.sparkSession
    data = whole_text().cast("binary")
    rows = stage_table(
        spark,
        docs.select(F.col("doc_id").cast("long"), (F.octet_length(whole_text()) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.md5(data).alias("_group")),
        "sizes",
    )
    groups = rows.groupBy("_group").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # A sixteenth of the small groups goes to bundles of a sixteenth of the size, and so on.
    level = F.pmod(F.xxhash64("_group"), F.lit(256))
    bundle = F.concat_ws("-", F.when(level == 0, "2").when(level < 16, "1").otherwise("0"), F.pmod(F.xxhash64("_group", F.lit(1)), F.lit(BUNDLES)))
    single = F.col("bytes") * SINGLE_SHARE > total
    units = groups.groupBy(F.when(single, F.col("_group")).otherwise(bundle).alias("unit")).agg(F.sum("bytes").alias("bytes"))
    placed = schedule({r["unit"]: r["bytes"] for r in units.collect()}, shards)  # SINGLE_SHARE + 3 BUNDLES at most
    where = spark.createDataFrame(list(placed.items()), "unit string, shard int")
    alone = F.broadcast(where.select(F.col("unit").alias("_group"), F.col("shard").alias("_alone")))
    bundled = F.broadcast(where.select(F.col("unit").alias("_bundle"), F.col("shard").alias("_bundled")))
    dealt = rows.join(alone, "_group", "left").withColumn("_bundle", bundle).join(bundled, "_bundle", "left")
    dealt = dealt.withColumn("shard", F.coalesce("_alone", "_bundled")).select("doc_id", "size", "text_crc32", "shard")
    return number_rows(dealt, "shard", ["doc_id", "text_crc32"], "slot")


def balanced_shards(spark: SparkSession, location: str, shards: int = 16) -> DataFrame:
    """All documents in shards of near-equal bytes (law ``bytes``; no shard is ever grown)."""
    dealt = shard_documents(read_table(spark, location, "documents"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
