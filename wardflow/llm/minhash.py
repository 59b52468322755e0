"""Near-duplicate documents by BagMinHash signatures of their five-word shingles.

A document is a bag of shingles: repeated shingles weigh more. Every shingle runs a Poisson process over
time and weight, the same in all documents; a document sees the events below its own weight of the shingle,
and each of its signature's components keeps the earliest event it gets. Two components agree as often as
the weighted Jaccard similarity says. The weight axis is split into blocks 0-1, 1-2, 2-4, 4-8 and so on, and a
process stops once it can no longer improve the signature, so heavy shingles cost little more than others.

Bands of the signature propose pairs; their exact similarity, the shared part of both bags, decides. Where the texts
of a bucket then still lie in several components, their rarest shingles show which pairs could be similar after all.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .common import kept_by_worker, read_table, whole_text
from ..operators.components import connected_components

SHINGLE, BANDS, ROWS = 5, 20, 4
CACHE_WORDS = 300_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of a whole text and how often each occurs.

    Words are lower-case runs between white space. A text of one to four words is one shingle.
    """
    known, words = kept_by_worker(dict), text.lower().split()
    if len(known) > CACHE_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(ids))
    if not size:
        return ids, np.empty(0, int)
    value = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        value = value * np.uint64(0x9E3779B97F4A7C15) + ids[i : len(ids) - size + 1 + i]
    return np.unique(mix(value), return_counts=True)


def signature(hashes: np.ndarray, weights: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Times of the earliest event of each component, as integers that agree for the same event."""
    best = np.full(size, np.inf)
    seed, low, high, weight = [hashes], [np.zeros(len(hashes))], [np.ones(len(hashes))], [weights]
    block = 1
    while (heavy := weights > block).any():
        seed.append(mix(hashes[heavy] + np.uint64(block)))
        low.append(np.full(heavy.sum(), float(block)))
        high.append(np.full(heavy.sum(), 2.0 * block))
        weight.append(weights[heavy])
        block *= 2
    seed, low, high, weight = map(np.concatenate, (seed, low, high, weight))
    time, event = np.zeros(len(seed)), 0
    while len(seed):
        # So many events of each process that one step usually reaches every component.
        steps = max(1, 4 * size // len(seed))
        draw = mix(seed[:, None] + np.arange(event + 1, event + steps + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / (high - low)[:, None]
        wait[:, 0] += time
        times = np.add.accumulate(wait, axis=1)
        other = mix(draw)
        level = low[:, None] + (high - low)[:, None] * ((other >> np.uint64(32)).astype(float) / 2**32)
        seen = level < weight[:, None]
        np.minimum.at(best, ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(int)[seen], times[seen])
        going = times[:, -1] < best.max()
        seed, low, high, weight, time = seed[going], low[going], high[going], weight[going], times[going, -1]
        event += steps
    return best.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def _signed(batches):
    for batch in batches:
        keys = []
        for text in batch.column(1).to_pylist():
            times = signature(*shingles(text)).reshape(BANDS, ROWS).astype(np.uint64)
            key = np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in times.T:
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
            keys.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["node", "bands"])


def _neighbours(batches):
    """Pairs of each row with the next one, the first and the last of its bucket, in sorted rows."""
    table = pa.Table.from_batches(list(batches))
    if not len(table):
        return
    bucket, node = (table.column(k).to_numpy() for k in (0, 1))
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[start, len(bucket)])
    first, last = np.repeat(node[start], sizes), np.repeat(node[start + sizes - 1], sizes)
    follows = bucket[1:] == bucket[:-1]
    a = np.r_[node[1:][follows], node, node]
    b = np.r_[node[:-1][follows], first, last]
    pairs = np.unique(np.c_[np.minimum(a, b), np.maximum(a, b)][a != b], axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    @F.pandas_udf("double")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        bag = lru_cache(maxsize=64)(shingles)
        return pd.Series([similarity(bag(x), bag(y)) for x, y in zip(left, right, strict=True)], dtype=float)

    side = lambda k: texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(overlap("text_a", "text_b") >= least).select("a", "b")


def _spanning(members: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of buckets whose texts lie in more than one component, with their ``component``."""
    placed = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return placed.join(several.select("bucket"), "bucket")


def _bags(batches):
    """Every distinct shingle of each text with its weight and that of the whole text."""
    for batch in batches:
        bags = [shingles(t) for t in batch.column(1).to_pylist()]
        spread = lambda values: np.repeat(values, [len(h) for h, _ in bags]).astype(np.int64)
        columns = [spread(batch.column(0).to_numpy()), np.concatenate([h for h, _ in bags]).view(np.int64), np.concatenate([w for _, w in bags]).astype(np.int64), spread([w.sum() for _, w in bags])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "shingle", "weight", "size"])


def _rest(spanning: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """All pairs of texts in different components that can be ``least`` similar.

    Each text lists its shingles from the rarest to the most frequent. What two texts share starts with their first
    common shingle, so the rest of either list bounds it. A pair whose bound is too low at a common shingle is no link;
    texts of a large group that all have a few words of their own are set apart this way without being compared.
    """
    spark, placed = texts.sparkSession, spanning.select("node", "component").distinct()
    bags = placed.join(texts, "node").select("node", "text").mapInArrow(_bags, "node long, shingle long, weight long, size long")
    bags = stage_table(spark, bags, "shingles")
    shared = bags.join(bags.groupBy("shingle").count().where("count > 1"), "shingle")
    text = Window.partitionBy("node").orderBy(F.desc("count"), F.desc("shingle"))  # running sums from here count what is left
    left = shared.withColumn("left", F.sum("weight").over(text)).where(F.col("left") >= least * F.col("size") - 1e-6)
    left = stage_table(spark, left.select("node", "shingle", "size", "left").join(placed, "node"), "rare")
    side = lambda k: left.select("shingle", *[F.col(c).alias(f"{c}_{k}") for c in ("node", "size", "left", "component")])
    bound = (1 + least) * F.least("left_a", "left_b") >= least * (F.col("size_a") + F.col("size_b")) - 1e-6
    a, b = side("a"), side("b")
    fits = (a.shingle == b.shingle) & (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b")) & bound
    return a.join(b, fits).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _link_rest(members: DataFrame, texts: DataFrame, edges: DataFrame, least: float) -> DataFrame:
    """Components once no two texts of a bucket can be similar but in different components."""
    spark = members.sparkSession
    found = stage_table(spark, connected_components(edges), "components")
    spanning = stage_table(spark, _spanning(members, found), "spanning")
    if spanning.isEmpty():
        return found
    more = _verified(stage_table(spark, _rest(spanning, texts, least), "pairs"), texts, least)
    # Known components go on as flat stars, which settle at once.
    return connected_components(found.select("node", "component").union(more).toDF("a", "b"))


def _placed(docs: DataFrame, least: float) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_id`` and the ``component`` of linked texts it is in."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).alias("node"), whole_text().alias("text"))
    # Equal texts have equal signatures: one row for each, whatever the number of copies.
    signed = rows.where(F.length(F.trim("text")) > 0).select("node", "text").mapInArrow(_signed, "node long, bands array<long>")
    signed = signed.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = stage_table(spark, signed, "bands")
    busy = shared.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stage_table(spark, shared.join(busy, "bucket").select("bucket", "node"), "buckets")
    # Ranges of bucket and node split a large bucket over tasks; the buckets of other bands split elsewhere.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = members.repartitionByRange(parts, "bucket", "node").sortWithinPartitions("bucket", "node")
    pairs = stage_table(spark, ranged.mapInArrow(_neighbours, "a long, b long").distinct(), "pairs")
    involved = members.select("node").distinct()
    texts = stage_table(spark, rows.select("node", "text").join(involved, "node").dropDuplicates(["node"]), "texts")
    # First one pair for each text; then only pairs that would still join two components.
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    edges = stage_table(spark, _verified(nearest, texts, least), "edges")
    found = stage_table(spark, connected_components(edges), "components")
    label = lambda k: found.select(F.col("node").alias(k), F.col("component").alias(f"in_{k}"))
    apart = pairs.join(nearest, ["a", "b"], "left_anti").join(label("a"), "a", "left").join(label("b"), "b", "left")
    apart = apart.where(~F.coalesce(F.col("in_a") == F.col("in_b"), F.lit(False))).select("a", "b")
    more = stage_table(spark, _verified(apart, texts, least), "edges")
    found = _link_rest(members, texts, found.select("node", "component").union(more).toDF("a", "b"), least)
    placed = rows.select("doc_id", "node").join(found, "node", "left").select("doc_id", F.col("node").alias("text_id"), F.coalesce("component", "node").alias("component"))
    return stage_table(spark, placed, "placed")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_id`` (equal for equal texts) and ``class_id``, the smallest
    ``doc_id`` among the documents that a chain of pairs of at least ``least`` similarity links to it.

    NULL and empty texts are equal. Repeated rows stay. A class of NULL ids only has a NULL class id. Other
    columns are ignored. Texts that occur often are compared once.
    """
    placed = _placed(docs, least)
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(smallest, "component").select("doc_id", "text_id", "class_id")


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id, with all its columns.

    A document without id stays only if its class has no ids. Of repeated rows of the kept document one
    stays. An id that stands on different texts counts as one document for each of them.
    """
    rows = _placed(docs, least).groupBy("component", "text_id", "doc_id").agg(F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_id")
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    stays = (F.col("text_id") == F.col("first.text_id")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    judged = rows.join(first, "component").select(F.xxhash64("doc_id", "text_id").alias("_row"), stays.alias("_stays"), "copies")
    # Most documents stay and stand once; only the others are looked up.
    judged = stage_table(docs.sparkSession, judged.where("not _stays or copies > 1").drop("copies"), "judged")
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(whole_text())))
    once = keyed.join(judged, "_row", "left_anti")
    again = keyed.join(judged.where("_stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.union(again).drop("_row")


def duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_table(spark, location, "documents"))
