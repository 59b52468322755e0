"""How quality filters interact: what each one removes, in every order in which they may run.

One pass over the bytes of a text finds its words, capitals, code points and symbols. A table gives every byte
its class, a second one says what a class does after another: it is a finite-state machine whose state is the
class of the last byte, so all steps of a slice are looked up at once. Words go as spans of bytes into a hash
table that compares them byte by byte when hashes meet.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, whole_text

#: Classes of bytes: white space, capital letter, symbol, later byte of a character, any other.
SPACE, CAPITAL, SYMBOL, LATER, OTHER = range(5)
CLASSES = np.full(256, OTHER, np.uint8)
CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE
CLASSES[ord("A") : ord("Z") + 1] = CAPITAL
CLASSES[list(b"#$%&*|")] = SYMBOL
CLASSES[0x80:0xC0] = LATER
#: What the machine does on a class after another: nothing, begin a word, end a word.
STAY, BEGIN, END = range(3)
STEPS = np.full((5, 5), STAY, np.uint8)
STEPS[SPACE, 1:] = BEGIN
STEPS[1:, SPACE] = END
#: Bytes that the machine reads at a time.
SLICE = 1 << 20

FILTERS = "ABCDE"


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a whole UTF-8 text.

    Reads slices, so beyond the text it needs memory for one slice and for the distinct words.
    """
    words, seen, counts, last, begun = 0, set(), np.zeros(5, np.int64), SPACE, 0
    for at in range(0, len(text) + 1, SLICE):
        found = CLASSES[np.frombuffer(text, np.uint8, min(SLICE, len(text) - at), at)]
        counts += np.bincount(found, minlength=5)
        if at + SLICE > len(text):
            found = np.append(found, np.uint8(SPACE))  # the end of the text ends its last word
        steps = STEPS[np.append(np.uint8(last), found[:-1]), found]
        begins, ends = (np.flatnonzero(steps == step) + at for step in (BEGIN, END))
        if last != SPACE:
            begins = np.append(begun, begins)
        words += len(ends)
        seen.update([text[a:b] for a, b in zip(begins.tolist(), ends.tolist())])
        last, begun = found[-1], begins[-1] if len(begins) else begun
    return words, len(seen), int(counts[CAPITAL]), int(counts.sum() - counts[LATER]), int(counts[SYMBOL])


def _counted(batches):
    for batch in batches:
        found = np.array([text_counts(t) for t in batch.column(1).to_pylist()], np.int64).reshape(-1, 5)
        names = ["doc_id", "text", "part", "words", "distinct_words", "capitals", "code_points", "symbols"]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T.copy())], names)


def failed_filters(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, ``part`` (its language, empty if NULL), ``digest`` of the text, and ``fails``,
    the letters of the filters that its text alone fails.

    A: under 100 words. B: fewer than 80 distinct words per 100. C: over 10 capitals per 100 characters. D: any of
    ``# $ % & * |``. NULL texts are empty. Filter E, copies of an earlier document, needs the whole table.
    """
    part = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("text"), part.alias("part"))
    schema = "doc_id long, text binary, part string, words long, distinct_words long, capitals long, code_points long, symbols long"
    letter = lambda name, fails: F.when(fails, F.lit(name)).otherwise(F.lit(""))
    fails = F.concat(
        letter("A", F.col("words") < 100),
        letter("B", 100 * F.col("distinct_words") < 80 * F.col("words")),
        letter("C", 100 * F.col("capitals") > 10 * F.col("code_points")),
        letter("D", F.col("symbols") > 0),
    )
    return texts.mapInArrow(_counted, schema).select("doc_id", "part", F.sha2("text", 256).alias("digest"), fails.alias("fails"))


def _failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones of each ``part`` by the letters of all filters that they fail."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed_filters(docs).join(known, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies shrink to a row for each kind before they meet, so a text that a third of the rows share fits.
    kind = ["digest", "part", "fails", "good", "toxic"]
    rows = rows.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    nameless = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    kinds = rows.groupBy(*kind).agg(F.sum("n").alias("n"), nameless, first)
    kinds = kinds.withColumn("earliest", F.min("first.doc_id").over(Window.partitionBy("digest")))
    passing = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct("fails", passing.alias("n")), F.struct(F.concat("fails", F.lit("E")).alias("fails"), (F.col("n") - passing).alias("n"))))
    kinds = kinds.select("part", "good", "toxic", split.alias("copy")).select("part", "copy.fails", "copy.n", "good", "toxic")
    total = lambda share, name: F.sum(F.col("n") * share).alias(name)
    return kinds.where("n > 0").groupBy("part", "fails").agg(total(F.lit(1), "n"), total(F.col("good"), "good"), total(F.col("toxic"), "toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove from each part in each of their 120 orders, one row per ``part``,
    ``filter_order`` and ``step`` (from 1), zeros included.

    ``kept`` documents are left after the step, ``removed`` ones go in it, ``redundant`` ones fail its filter but went
    before, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are removed ones with these labels.
    ``shapley`` adds up what the step's filter removes over all orders. Repeated rows count each time and are no
    copies of each other; a document without id is no copy and has none. Contradicting labels count as both. No
    documents give no rows.
    """
    counts = _failure_counts(docs, labels)
    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    each = counts.withColumn("filter_order", F.explode(orders))
    removing = F.regexp_instr("filter_order", F.concat(F.lit("["), F.col("fails"), F.lit("-]")))  # 0: none
    each = each.withColumn("removed_at", F.when(removing > 0, removing).otherwise(len(FILTERS) + 1))
    each = each.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    here, before = F.col("removed_at") == F.col("step"), F.col("removed_at") < F.col("step")
    count = lambda which, name, what="n": F.sum(F.when(which, F.col(what)).otherwise(0)).cast("long").alias(name)
    steps = each.groupBy("part", "filter_order", "step", letter.alias("filter")).agg(
        count(F.col("removed_at") > F.col("step"), "kept"),
        count(here, "removed"),
        count(before & F.contains("fails", letter), "redundant"),
        count(F.col("fails") == letter, "unique_fails"),
        count(here, "good_lost", "good"),
        count(here, "toxic_lost", "toxic"),
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audited_filters(spark: SparkSession, location: str) -> DataFrame:
    """Interactions of the filters over all documents."""
    return filter_interactions(read_table(spark, location, "documents"), read_table(spark, location, "labels"))
