"""Removing passages that occur again anywhere in the corpus, by a distributed suffix sort.

A passage of 200 bytes that occurs twice has the same lowest-hashed 64 bytes (its anchor) at the same offset
both times, so only suffixes that start at anchors are sorted, and of these only those whose anchor occurs
elsewhere. Each task sorts its suffixes into runs. Runs travel front-coded: every suffix gives the length of
the prefix it shares with the one before it, and the rest. The receiving task merges them with a loser tree
that compares two suffixes from their known common prefix on. Behind each suffix stands the text left of
its anchor, read backwards, so neighbours in the order show how far repeated text reaches on both sides.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table
from .common import read_table, whole_text
from .minhash import mix

#: Bytes of an anchor, and suffixes in one sorted run.
ANCHOR, RUN = 64, 50_000
#: Groups of suffixes with up to so many different surroundings are compared pair by pair.
PAIRWISE = 24
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 2**64)))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the lowest-hashed ``ANCHOR`` bytes of every ``length`` bytes of ``data``."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = _powers(1 << max(17, int(len(data)).bit_length()))
    total = np.r_[np.uint64(0), np.add.accumulate(_byte_values()[data] * up[: len(data)])]
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    # The position stands in the low bits, so equal hashes yield to the leftmost.
    width, n, low = length - ANCHOR + 1, len(hashes), np.uint64(28)
    keys = (hashes >> low << low) | np.arange(n, dtype=np.uint64)
    blocks = np.r_[keys, np.full(-n % width, 2**64 - 1, np.uint64)].reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[: n - width + 1], ahead[width - 1 : n]) & np.uint64((1 << 28) - 1)
    at = np.unique(lowest.astype(np.int64)) if (lowest[1:] < lowest[:-1]).any() else lowest[np.r_[True, lowest[1:] != lowest[:-1]]].astype(np.int64)
    return at, hashes[at]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    size = min(len(a), len(b)) - known
    apart = int.from_bytes(a[known : known + size], "big") ^ int.from_bytes(b[known : known + size], "big")
    return known + size - (apart.bit_length() + 7) // 8


def front_code(items: list[tuple]) -> bytes:
    """A sorted run of (suffix with its left side, length of the suffix, text, position)."""
    shared = [0, *(common_prefix(a[0], b[0]) for a, b in zip(items, items[1:]))]
    rest = [s[0][k:] for s, k in zip(items, shared, strict=True)]
    columns = [np.array([(k, len(r), s[1]) for k, r, s in zip(shared, rest, items, strict=True)], "<u4"), np.array([s[2:] for s in items], "<i8")]
    return np.uint32(len(items)).tobytes() + b"".join(c.tobytes() for c in columns) + b"".join(rest)


def read_run(data: bytes):
    """The items of a front-coded run, each with the prefix it shares with the one before."""
    n = int(np.frombuffer(data, "<u4", 1)[0])
    sizes = np.frombuffer(data, "<u4", 3 * n, 4).reshape(n, 3).tolist()
    places = np.frombuffer(data[4 + 12 * n : 4 + 28 * n], "<i8").reshape(n, 2).tolist()
    at, last = 4 + 28 * n, b""
    for (shared, size, suffix), (text, position) in zip(sizes, places, strict=True):
        last = last[:shared] + data[at : at + size]
        at += size
        yield shared, last, suffix, text, position


def merge_runs(runs: list[bytes]):
    """All items in order, each with the prefix it shares with the one before: a loser tree.

    Every waiting item knows its common prefix with the item that came out last. The longer one comes
    first; only items with equal ones are compared, from there on, and the loser notes how far it
    agreed with the winner.
    """
    readers = [read_run(r) for r in runs]
    width = 1 << max(0, len(readers) - 1).bit_length()
    heads = [next(readers[i], None) if i < len(readers) else None for i in range(width)]
    prefix = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        shared = common_prefix(x, y, prefix[a])
        first, second = (a, b) if x[shared : shared + 1] <= y[shared : shared + 1] else (b, a)
        prefix[second] = shared
        return first, second

    losers, winners = [0] * width, [*([0] * width), *range(width)]
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if width > 1 else 0
    while heads[top] is not None:
        yield prefix[top], *heads[top][1:]
        heads[top] = next(readers[top], None)
        prefix[top] = heads[top][0] if heads[top] else 0
        node = (top + width) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_reach(group: list[tuple], length: int) -> list[tuple[int, int]]:
    """For each item of a group with one anchor: how far repeated text reaches left and right of it.

    ``group`` holds (shared prefix, string, length of the suffix, ...) in order. Both are 0 where no
    ``length`` bytes around the anchor occur again. All such passages contain the anchor, so they join.
    """
    kinds, kind_of = [], []  # different surroundings: [string, suffix length, items, left, right, shared]
    for shared, string, suffix, *_ in group:
        if kinds and shared == len(string) == len(kinds[-1][0]) and suffix == kinds[-1][1]:
            kinds[-1][2] += 1
        else:
            kinds.append([string, suffix, 1, 0, 0, min(shared, suffix, kinds[-1][1]) if kinds else 0])
        kind_of.append(len(kinds) - 1)
    for kind in kinds:
        if kind[2] > 1 and len(kind[0]) >= length:
            kind[3:5] = len(kind[0]) - kind[1], kind[1]
    if 1 < len(kinds) <= PAIRWISE:
        for i, a in enumerate(kinds):
            right = length
            for b in kinds[i + 1 :]:
                right = min(right, b[5])
                left = common_prefix(a[0][a[1] :], b[0][b[1] :])
                if left + right >= length:
                    for k in (a, b):
                        k[3], k[4] = max(k[3], left), max(k[4], right)
    elif len(kinds) > PAIRWISE:
        _reach_by_offset(kinds, length)
    return [(kinds[k][3], kinds[k][4]) for k in kind_of]


def _reach_by_offset(kinds: list[list], length: int) -> None:
    """The same for many surroundings: for each offset of the anchor in a passage, the items that share
    the right part are neighbours, and those that also share the left part have equal hashes."""
    suffix, shared = (np.array([k[i] for k in kinds]) for i in (1, 5))
    left = np.array([len(k[0]) - k[1] for k in kinds])
    behind = np.zeros((len(kinds), length - ANCHOR), np.uint8)
    for row, k in zip(behind, kinds, strict=True):
        row[: len(k[0]) - k[1]] = np.frombuffer(k[0], np.uint8)[k[1] :]
    value, reach = np.zeros(len(kinds), np.uint64), np.array([k[3:5] for k in kinds])
    for offset in range(length - ANCHOR + 1):
        if offset:
            value = mix(value * np.uint64(_BASE) + _byte_values()[behind[:, offset - 1]])
        fits = np.flatnonzero((left >= offset) & (suffix >= length - offset))
        right = np.cumsum(shared < length - offset).astype(np.uint64)
        _, where, count = np.unique(mix(value[fits] + mix(right[fits])), return_inverse=True, return_counts=True)
        again = fits[count[where] > 1]
        reach[again] = np.maximum(reach[again], [offset, length - offset])
    for k, r in zip(kinds, reach.tolist(), strict=True):
        k[3:5] = r


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``text_id`` (hash of the text), ``start`` and ``end`` of stretches that are covered by passages of
    ``length`` bytes occurring more than once in ``docs``. Stretches may overlap."""
    spark = docs.sparkSession
    data = whole_text().cast("binary")
    rows = docs.select(F.xxhash64(whole_text()).alias("text_id"), data.alias("data")).where(F.octet_length(data) >= length)
    # Of equal texts one takes part; the others make all of it a repeated passage.
    texts = stage_table(spark, rows.select("text_id", F.length("data").alias("size")).groupBy("text_id").agg(F.count("*").alias("copies"), F.first("size").alias("size")), "texts")

    def find(batches):
        for batch in batches:
            found = [anchors(np.frombuffer(d.as_buffer(), np.uint8), length) for d in batch.column(1)]
            if found:
                at, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
                ids = np.repeat(batch.column(0).to_numpy(), [len(a) for a, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32))], ["anchor", "text_id", "at"])

    found = stage_table(spark, rows.select("text_id", "data").mapInArrow(find, "anchor long, text_id long, at int"), "anchors")
    place = F.xxhash64("text_id", "at")
    again = found.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("anchor")
    wanted = found.join(again, "anchor").groupBy("text_id").agg(F.collect_set(F.struct("at", "anchor")).alias("anchors"))
    wanted = stage_table(spark, wanted, "wanted")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sort(batches):
        runs: list[list[tuple]] = [[] for _ in range(buckets)]
        held = 0

        def flush():
            full = [(b, front_code(sorted(r))) for b, r in enumerate(runs) if r]
            for r in runs:
                r.clear()
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in full], pa.int32()), pa.array([d for _, d in full], pa.binary())], ["bucket", "run"])

        for batch in batches:
            for text, data, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                at, keys = (places.values.field(k).to_numpy() for k in ("at", "anchor"))
                for x, bucket in zip(at.tolist(), (keys.view(np.uint64) % np.uint64(buckets)).tolist(), strict=True):
                    suffix = data[x : x + length]
                    runs[bucket].append((suffix + data[max(0, x - length + ANCHOR) : x][::-1], len(suffix), text, x))
                held += len(at)
                if held >= RUN:
                    held = 0
                    yield flush()
        if held:
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        out, group = [], []

        def close():
            if len(group) > 1:
                for (*_, text, at), (left, right) in zip(group, repeated_reach(group, length), strict=True):
                    if right:
                        out.append((text, at - left, at + right))

        for item in merge_runs(table.column("run").to_pylist()):
            if min(item[0], item[2]) < ANCHOR:
                close()
                group = []
            elif item[3:] == group[-1][3:]:
                continue  # the same place of a repeated row
            group.append(item)
        close()
        return pa.table([pa.array([o[i] for o in out], pa.int64()) for i in range(3)], ["text_id", "start", "end"])

    chosen = rows.join(_marks(wanted), F.pmod("text_id", F.lit(_MARKS)) == F.col("mark")).drop("mark")
    runs = chosen.dropDuplicates(["text_id"]).join(wanted, "text_id").select("text_id", "data", "anchors").mapInArrow(sort, "bucket int, run binary")
    spans = runs.groupBy("bucket").applyInArrow(merge, "text_id long, start long, end long")
    return spans.union(texts.where("copies > 1").select("text_id", F.lit(0).cast("long"), F.col("size").cast("long")))


_MARKS = 1 << 20


def _marks(keyed: DataFrame) -> DataFrame:
    """A rough filter for rows whose ``text_id`` may occur in ``keyed``: at most ``_MARKS`` numbers,
    a few megabytes for any corpus, so that most other rows need not be shuffled."""
    return F.broadcast(keyed.select(F.pmod("text_id", F.lit(_MARKS)).alias("mark")).distinct())


def _cut(batches):
    for batch in batches:
        rows = []
        for data, spans in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
            kept, end, runs, removed = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: (s["start"], s["end"])):
                if span["start"] > end or not runs:
                    kept.append(data[end : span["start"]])
                    runs, end, removed = runs + 1, span["start"], removed
                removed += max(0, span["end"] - end)
                end = max(end, span["end"])
            rows.append((b"".join([*kept, data[end:]]), removed, runs))
        made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else ([], [], []), (pa.binary(), pa.int64(), pa.int64()), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *made], [*batch.schema.names[:-2], "_kept", "_removed", "_spans"])


def cut_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """All rows and columns of ``docs`` with ``_kept`` (the bytes of the text outside repeated passages),
    ``_removed`` (bytes) and ``_spans`` (stretches cut out).

    Passages are judged on the input: every byte inside ``length`` bytes that also start elsewhere, in
    the same text or another, goes, in all places. Bytes of a character may be split. NULL texts
    count as empty, and texts under ``length`` bytes stay whole.
    """
    spark = docs.sparkSession
    spans = repeated_spans(docs, length).groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("_list"))
    spans = stage_table(spark, spans.withColumnRenamed("text_id", "_text_id"), "spans")
    rows = docs.withColumn("_text_id", F.xxhash64(whole_text()))
    marks = _marks(spans.withColumnRenamed("_text_id", "text_id"))
    marked = F.pmod("_text_id", F.lit(_MARKS)) == F.col("mark")
    data = whole_text().cast("binary").alias("_data")
    whole = rows.join(marks, marked, "left_anti").select(*docs.columns, data, F.lit(0).cast("long").alias("_removed"), F.lit(0).cast("long").alias("_spans")).withColumnRenamed("_data", "_kept")
    touched = rows.join(marks, marked, "left_semi").join(spans, "_text_id", "left").select(*docs.columns, data, "_list")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return touched.mapInArrow(_cut, f"{kinds}, _kept binary, _removed long, _spans long").union(whole)


def without_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` and ``n_chars``, if there is one, set anew; texts that had
    nothing else go. Characters that a cut splits are dropped. Other columns may have any names."""
    cut = cut_repeated(docs.select("doc_id", "text", F.struct(*docs.columns).alias("doc")), length)
    text = F.when(F.col("_spans") == 0, F.col("text")).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("_kept").cast("string")), "�", ""))
    kept = cut.where((F.col("_spans") == 0) | (F.length("_kept") > 0)).select("doc", text.alias("text"))
    made = {"text": F.col("text")} | {f.name: F.length("text").cast(f.dataType) for f in docs.schema if f.name == "n_chars"}
    return kept.select(*[made.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def deduplicated_passages(spark: SparkSession, location: str, length: int = 200) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur again."""
    cut = cut_repeated(read_table(spark, location, "documents").select("doc_id", "text"), length)
    size = F.octet_length(whole_text()).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), F.col("_removed").alias("n_removed"), F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))
