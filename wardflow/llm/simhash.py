"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A document's fingerprint has a bit set where more than half of its hashed shingles have it set, so similar
documents differ in few bits. A BK-tree holds fingerprints: every child hangs at its parent by the number of
bits that differ, and a search follows only the edges within the radius of the distance it measured.

The trees are sharded so that no fingerprint needs to meet every tree. Two fingerprints that differ in at most
``RADIUS`` bits agree in one of ``RADIUS + 1`` blocks of bits, so each one joins the shards of its blocks. A
shard with too many fingerprints for one tree is split the same way by its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import join_lookup
from ..session import stage_table
from .common import read_table, whole_text
from ..operators.components import connected_components

BITS, SHINGLE, RADIUS, SEED = 64, 3, 2, 42
#: Fingerprints of one tree, at most. Shards of so few free bits that they can't hold more end the splitting.
TREE_ROWS = 4096
#: Shingles counted, and fingerprints searched for, at a time.
SLICE = 1 << 15
SEARCHES = 1 << 10


def fingerprint(text: bytes) -> int:
    """SimHash of a whole UTF-8 text as an unsigned number; 0 without words.

    Words are runs without ASCII white space, A to Z count as a to z. Repeated shingles count each time.
    Needs about a dozen bytes of memory per byte of text.
    """
    words = text.lower().split()
    if not words:
        return 0
    size, joined = min(SHINGLE, len(words)), b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1]
    ends = ends[size - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SLICE):
        spans = zip(starts[at : at + SLICE].tolist(), ends[at : at + SLICE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


class BKForest:
    """BK-trees over distinct fingerprints, built level by level for all trees at once.

    ``root`` names for each fingerprint the row that its tree starts with.
    """

    WIDTH = BITS + 1 + 2 * RADIUS  # distances that an edge or a search may name, shifted by RADIUS

    def __init__(self, prints: np.ndarray, root: np.ndarray):
        self.prints, self.root = prints, root
        at, waiting = root.copy(), np.flatnonzero(root != np.arange(len(root)))
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            # All that differ from a node in equally many bits go to one child, the first of them.
            edge, first, place = np.unique(self._edge(at[waiting], self._apart(waiting, at[waiting])), return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(waiting[first])
            at[waiting] = waiting[first][place]
            waiting = waiting[at[waiting] != waiting]
        order = np.argsort(edges := np.concatenate(edges))
        self.edges, self.children = edges[order], np.concatenate(children)[order]

    def _apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def _edge(self, node: np.ndarray, apart: np.ndarray) -> np.ndarray:
        return node * self.WIDTH + apart + RADIUS

    def near(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of ``rows`` and the fingerprints of their trees within the radius."""
        node = self.root[rows]
        while len(rows):
            apart = self._apart(rows, node)
            yield rows[apart <= RADIUS], node[apart <= RADIUS]
            if not len(self.edges):
                return
            wanted = self._edge(node, apart)[:, None] + np.arange(-RADIUS, RADIUS + 1)
            found = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            row, step = np.nonzero(self.edges[found] == wanted)
            rows, node = rows[row], self.children[found[row, step]]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows the smallest label of all rows that they reach."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label[:] = label[label]


def _whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows of shard and fingerprint, sorted by shard, in pieces that never cut a shard."""
    held = np.empty((0, 2), np.int64)
    for batch in chain(batches, [None]):
        cut = len(held)
        if batch is not None:
            held = np.r_[held, np.c_[batch.column(0).to_numpy(), batch.column(1).to_numpy()]]
            cut = int(np.searchsorted(held[:, 0], held[-1, 0])) if len(held) else 0
        if cut:
            yield held[:cut]
            held = held[cut:]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint that its shard's tree links to a smaller one, with the smallest that it reaches there."""
    for rows in _whole_shards(batches):
        starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
        root = np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
        forest, label = BKForest(rows[:, 1].astype(np.uint64), root), np.arange(len(rows))
        for at in range(0, len(rows), SEARCHES):
            for a, b in forest.near(np.arange(at, min(at + SEARCHES, len(rows)))):
                _join(label, a, b)
        linked = label != np.arange(len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(rows[linked, 1]), pa.array(rows[label[linked], 1])], ["a", "b"])


def _split(free: int) -> list[int]:
    """The free bits that remain after fixing one of ``RADIUS + 1`` blocks of the ``free`` ones."""
    places = [k for k in range(BITS) if free >> k & 1]
    blocks = np.array_split(places, RADIUS + 1)
    return [free & ~sum(1 << int(k) for k in block) for block in blocks]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> BITS - 1 else bits


def _shards(prints: DataFrame) -> DataFrame:
    """Rows ``shard, fingerprint``: any two fingerprints within the radius share a shard of bounded size."""
    spark, frees, done = prints.sparkSession, [(1 << BITS) - 1], None
    level = prints.withColumn("free", F.lit(_signed(frees[0])))
    while True:
        further = {free: _split(free) for free in frees}
        options = F.create_map(*chain(*((F.lit(_signed(free)), F.array(*map(F.lit, map(_signed, rest)))) for free, rest in further.items())))
        frees = sorted({free for rest in further.values() for free in rest})
        level = level.select("fingerprint", F.explode(options[F.col("free")]).alias("free"))
        fixed = F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
        level = stage_table(spark, level.select(F.xxhash64("free", fixed).alias("shard"), "free", "fingerprint"), "shards")
        sizes = stage_table(spark, level.groupBy("shard").count().where("count > 1"), "sizes")
        ready = level.join(sizes.where(F.col("count") <= TREE_ROWS), "shard", "left_semi").select("shard", "fingerprint")
        done = ready if done is None else done.union(ready)
        large = sizes.where(F.col("count") > TREE_ROWS)
        if large.isEmpty():
            return done
        level = level.join(large, "shard", "left_semi")


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that a chain of fingerprints at most ``RADIUS`` bits apart leads to.

    NULL and empty texts have fingerprint 0, which is linked like any other. Repeated rows stay. A component of
    NULL ids only has a NULL component id. Other columns are ignored; no rows give none.
    """
    spark = docs.sparkSession

    def signed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"))
    rows = stage_table(spark, texts.mapInArrow(signed, "doc_id long, fingerprint long"), "fingerprints")
    # Equal fingerprints count once from here on, whatever the number of copies.
    firsts = stage_table(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "firsts")
    sharded = _shards(firsts.select("fingerprint")).repartition("shard").sortWithinPartitions("shard")
    found = connected_components(sharded.mapInArrow(_links, "a long, b long"))
    placed = firsts.join(found, firsts.fingerprint == found.node, "left")
    placed = stage_table(spark, placed.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "placed")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stage_table(spark, join_lookup(placed.drop("first"), least, "component").drop("component"), "named")
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return join_lookup(rows, named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprints of all documents and the components they form."""
    return similar_fingerprints(read_table(spark, location, "documents"))
