"""Finding benchmark items in training documents by spaced seeds, with DataFrame functions only.

A seed is a mask over eight words in a row that leaves some positions out. Documents and items hash the
words that remain at every position. Equal hashes only line a document up with an item; then all words of
the item are compared with the document's in that alignment, so items are found although many words were replaced.
Words added or dropped shift the rest of an item, so the equal words of neighbouring alignments are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .common import read_table, whole_text
from .suffixes import _MARKS, _marks

#: Positions that each mask compares. Any one or two replaced words leave many windows intact.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7), (0, 1, 2, 4, 5, 7))
SPAN = 8
#: Alignments of an item that lie up to so many words apart count together.
DRIFT = 8
#: Seeds of the items are broadcast up to this number (about 50 MB), else both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _hash(mask: int, offsets: tuple[int, ...]) -> Column:
    at = [F.get("words", F.col("at") + o) for o in offsets]
    return F.when(F.col("at") + offsets[-1] < F.size("words"), F.xxhash64(F.lit(mask), *at))


def _positions(rows: DataFrame) -> DataFrame:
    # Without words there is still a position 0, which no mask fits.
    return rows.withColumn("at", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))))


def _rows_in(docs: DataFrame, keyed: DataFrame, column: Column) -> DataFrame:
    """``text_id`` (hash of the text) and ``column`` of the rows whose text may occur in ``keyed``."""
    rows = docs.select(F.xxhash64(whole_text()).alias("text_id"), column)
    return rows.join(_marks(keyed), F.pmod("text_id", F.lit(_MARKS)) == F.col("mark"), "left_semi")


def _leaks(docs: DataFrame, items: DataFrame, overlap: float) -> DataFrame:
    """``text_id``, ``item_id``, ``n_words`` and ``length`` (words of the item) of every item found in a text."""
    spark = docs.sparkSession
    known = items.select("item_id", words(whole_text()).alias("words")).where(F.size("words") > 0).distinct()
    known = known.withColumn("item", F.xxhash64("item_id", "words"))
    short = sorted(r[0] for r in known.select(F.size("words")).where(F.size("words") < SPAN).distinct().collect())
    masks = [*MASKS, *(tuple(range(n)) for n in short)]
    fits = [F.size("words") >= SPAN] * len(MASKS) + [F.size("words") == n for n in short]
    seeds = _positions(known).select(
        "item", F.col("at").alias("item_at"),
        F.explode(F.array(*[F.when(fit, _hash(k, m)) for k, (m, fit) in enumerate(zip(masks, fits, strict=True))])).alias("seed"),
    ).where("seed is not null")
    known = known.select("item", "item_id", F.col("words").alias("item_words"))
    if seeds.count() <= BROADCAST_SEEDS:
        seeds, known = F.broadcast(seeds), F.broadcast(known)
    searched = _positions(docs.select(F.xxhash64(whole_text()).alias("text_id"), words(whole_text()).alias("words"))).select(
        "text_id", "at", F.explode(F.array(*[_hash(k, m) for k, m in enumerate(masks)])).alias("seed")
    ).where("seed is not null")
    hits = searched.join(seeds, "seed").select("text_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
    aligned = stage_table(spark, hits.distinct(), "alignments")
    # Of equal texts one is compared.
    texts = _rows_in(docs, aligned, whole_text().alias("text")).dropDuplicates(["text_id"]).select("text_id", words(F.col("text")).alias("words"))
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    equal = F.filter(places, lambda i: F.get("words", i + F.col("shift")) == F.get("item_words", i))
    pairs = F.transform(equal, lambda i: F.struct(i.alias("item_at"), (i + F.col("shift")).alias("at")))
    compared = aligned.join(known, "item").join(texts, "text_id").select("text_id", "item", "item_id", "shift", F.size("item_words").alias("length"), pairs.alias("pairs"))
    near = Window.partitionBy("text_id", "item").orderBy("shift").rangeBetween(0, DRIFT)
    joined = compared.select("text_id", "item_id", "length", F.flatten(F.collect_list("pairs").over(near)).alias("pairs"))
    # A word counts once on either side, so a phrase that the item repeats must be repeated in the text.
    n_words = F.least(*[F.size(F.array_distinct(f"pairs.{side}")) for side in ("item_at", "at")])
    found = joined.select("text_id", "item_id", "length", n_words.alias("n_words")).where(F.col("n_words") >= overlap * F.col("length"))
    return stage_table(spark, found, "leaks")


def find_items(docs: DataFrame, items: DataFrame, overlap: float = 0.5) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain: ``doc_id``, ``item_id``,
    ``n_words`` (equal words in neighbouring alignments) and ``share`` of the item's words, the best place each.

    An item counts as contained from ``overlap`` of its words on. Items of under eight words must occur
    whole. Whole texts are searched; NULL and empty texts or items match nothing. Repeated rows of an id
    give one pair. Other columns are ignored.
    """
    found = _leaks(docs, items, overlap)
    best = _rows_in(docs, found, F.col("doc_id")).join(found, "text_id").groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", "length")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_words", (F.col("best.n_words") / F.col("best.length")).alias("share"))


def without_items(docs: DataFrame, items: DataFrame, overlap: float = 0.5) -> DataFrame:
    """The documents whose own text contains no benchmark item, with all their columns."""
    leaked = _leaks(docs, items, overlap).select(F.col("text_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64(whole_text()) == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
