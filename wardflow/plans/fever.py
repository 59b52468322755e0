"""The fever classifier: labelled temperatures, a seeded split, boosted trees, scoring, evaluation.

The training set is every Celsius body-temperature fact with a flag for 38 degrees or more. The
label is a threshold of the only feature, so model quality shows that the pipeline works rather
than anything clinical; callers can pass cohort-restricted facts (:func:`cohort_fever_training_set`)
so that consent and study criteria also govern training.

Training runs on MLlib (``GBTClassifier``): rows stay on the executors and only tree statistics
reach the driver. The fitted :class:`~pyspark.ml.PipelineModel` reads numbers and texts itself and knows
what stands for missing ones, so a restored model scores raw fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import month_start, threshold_label
from .quality import CELSIUS_UNITS, TEMPERATURE, expand_copies

LABEL = "has_fever"
FEATURES = ("temperature_celsius",)
FEVER_CUT = 38
SPLIT_KEYS = ("encounter_num", "instance_num", "start_date")


def temperature_facts(facts: DataFrame, celsius_only: bool = True) -> DataFrame:
    """Body-temperature facts with a value; by default only in the accepted Celsius spellings."""
    cond = (F.col("concept_cd") == TEMPERATURE) & F.col("nval_num").isNotNull()
    if celsius_only:
        cond = cond & F.col("units_cd").isin(*CELSIUS_UNITS)
    return facts.filter(cond)


def label_temperatures(temps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``temperature_celsius`` (the stored value, unconverted) and ``has_fever`` (1 at 38 or more)."""
    return temps.select(
        *keys,
        F.col("nval_num").alias("temperature_celsius"),
        threshold_label("nval_num", FEVER_CUT).alias(LABEL),
    )


def fever_training_set(facts: DataFrame) -> DataFrame:
    """One labelled row per Celsius temperature fact; repeated facts repeat."""
    return label_temperatures(temperature_facts(facts))


def cohort_fever_training_set(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """The training set restricted to facts of cohort encounters (each fact once)."""
    encounters = cohort.select("encounter_num").distinct()
    temps = temperature_facts(facts).join(encounters, "encounter_num", "left_semi")
    return label_temperatures(temps, ["encounter_num"])


def fever_rate_by_month(facts: DataFrame) -> DataFrame:
    """Monthly share of Celsius temperature readings at or above 38 degrees."""
    temps = temperature_facts(facts).filter(F.col("start_date").isNotNull())
    fever = F.col("nval_num") >= FEVER_CUT
    return (
        temps.groupBy(month_start("start_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(fever).alias("n_fever"),
            F.count_distinct("encounter_num").alias("n_encounters"),
        )
        .select(
            "month",
            "n_readings",
            "n_fever",
            (F.col("n_fever").cast("double") / F.col("n_readings").cast("double")).alias("fever_rate"),
            "n_encounters",
        )
    )


def split_rows(df: DataFrame, keys: Sequence[str], test_ratio: float = 0.30, seed: int = 42, validation_ratio: float = 0.0) -> DataFrame:
    """Add ``part`` ('test' with probability ``test_ratio``, 'validation' with ``validation_ratio``, else
    'train') from a seeded hash of ``keys``: reproducible for a seed, independent of partitioning and
    re-execution, and computed row by row without a shuffle. Rows with equal keys share a part."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1 << 30)).cast("double") / float(1 << 30)
    part = F.when(bucket < test_ratio, F.lit("test"))
    if validation_ratio:
        part = part.when(bucket < test_ratio + validation_ratio, F.lit("validation"))
    return df.withColumn("part", part.otherwise(F.lit("train")))


def fever_split(facts: DataFrame, test_ratio: float = 0.30, seed: int = 42) -> DataFrame:
    """The training set with its fact keys and a reproducible 'train'/'test' part.

    Equal rows are numbered and the number is hashed too, so copies of a fact fall independently.
    """
    temps = temperature_facts(facts)
    copies = expand_copies(temps.groupBy(*temps.columns).agg(F.count("*").alias("_n")), "_n").drop("_n")
    hashed = copies.withColumn("_row", F.xxhash64(*copies.columns)).drop("copy")
    labelled = label_temperatures(hashed, [*SPLIT_KEYS, "_row"])
    return split_rows(labelled, ["_row"], test_ratio, seed).drop("_row")


#: Categories of a text feature that trees tell apart, at most; the rarest others count as unseen ones.
CATEGORIES = 500


def category_index(train: DataFrame, feature: str) -> StringIndexerModel:
    """Numbers the most frequent texts of a feature; NULLs, rare and unseen texts share one more number."""
    counts = train.groupBy(F.col(feature).alias("text")).count().where("text is not null").orderBy(F.desc("count"), "text")
    labels = [r["text"] for r in counts.limit(CATEGORIES).collect()] or [""]
    return StringIndexerModel.from_labels(labels, feature, f"__i_{feature}", handleInvalid="keep")


def build_pipeline(
    means: dict[str, float],
    categories: Sequence[StringIndexerModel] = (),
    label: str = LABEL,
    seed: int = 42,
    max_iter: int = 20,
    max_depth: int = 3,
    max_bins: int = 1024,
    step_size: float = 0.3,
    min_rows: int = 1,
    validation: str | None = None,
) -> Pipeline:
    """Read numbers as double, missing ones as their mean, index texts, assemble, boost.

    ``means`` names the number features, ``categories`` index the text features. ``validation`` names a boolean column:
    its rows train nothing, and boosting ends when their loss no longer falls. ``max_bins`` sits above the number of
    distinct temperatures, so the exact 38-degree cut is available as a split candidate. ``min_rows`` is the fewest training rows
    that a leaf may rest on.
    """
    numbers = "".join(f", COALESCE(NANVL(CAST(`{f}` AS DOUBLE), NULL), {mean!r}D) AS `__i_{f}`" for f, mean in means.items())
    read = SQLTransformer(statement=f"SELECT *{numbers} FROM __THIS__")
    inputs = [f"__i_{f}" for f in means] + [c.getOutputCol() for c in categories]
    gbt = GBTClassifier(
        featuresCol="__features",
        labelCol=label,
        maxIter=max_iter,
        maxDepth=max_depth,
        maxBins=max_bins,
        stepSize=step_size,
        minInstancesPerNode=min_rows,
        seed=seed,
    )
    if validation:
        gbt = gbt.setValidationIndicatorCol(validation)
    return Pipeline(stages=[read, *categories, VectorAssembler(inputCols=inputs, outputCol="__features"), gbt])


def train_classifier(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL, seed: int = 42, validation: str | None = None, **boosting) -> PipelineModel:
    """Fit the boosted-tree pipeline on the training rows; text features become categories.

    ``boosting`` may set the other parameters of :func:`build_pipeline`. Rows where the column ``validation`` is true
    only decide the number of boosting steps.
    """
    data, types = train.withColumn(label, F.col(label).cast("double")), dict(train.dtypes)
    known = data.where(~F.col(validation)) if validation else data
    texts = [f for f in features if types[f] == "string"]
    numbers = [f for f in features if f not in texts]
    means = known.agg(*[F.avg(F.nanvl(F.col(f).cast("double"), F.lit(None))).alias(f) for f in numbers]).first().asDict() if numbers else {}
    means = {f: 0.0 if mean is None else mean for f, mean in means.items()}  # a number that no row has tells nothing
    return build_pipeline(means, [category_index(known, f) for f in texts], label, seed, validation=validation, **boosting).fit(data)


def persist_model(model: PipelineModel, path: str) -> None:
    """Store a fitted model, replacing what was at ``path``."""
    model.write().overwrite().save(path)


def restore_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_rows(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (0/1) and ``probability`` of class 1; drops the model's helper columns."""
    scored = model.transform(df)
    helper = [c for c in scored.columns if c.startswith("__") or c in ("rawPrediction", "probability", "prediction")]
    return scored.select(
        *[c for c in scored.columns if c not in helper],
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def train_fever_model(split: DataFrame, path: str, features: Sequence[str] = FEATURES, seed: int = 42) -> DataFrame:
    """Fit on the 'train' part only, persist at ``path``, and return the scored 'test' part."""
    model = train_classifier(split.filter(F.col("part") == "train"), features, LABEL, seed)
    persist_model(model, path)
    test = split.filter(F.col("part") == "test")
    return score_rows(model, test).select("temperature_celsius", LABEL, "prediction", "probability")


def score_temperatures(facts: DataFrame, model: PipelineModel) -> DataFrame:
    """Score every recorded temperature fact, whatever its unit, with a restored model."""
    temps = temperature_facts(facts, celsius_only=False).select(
        "encounter_num",
        "instance_num",
        "start_date",
        "units_cd",
        F.col("nval_num").alias("temperature_celsius"),
    )
    return score_rows(model, temps)


def evaluate_scores(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: test rows, accuracy, precision, recall and ROC AUC (ties counted half).

    The ratios come from one aggregation; AUC from MLlib's binary metrics without binning
    (``numBins=0``), which sorts the scores distributedly.
    """
    y = F.col(label) == 1
    p = F.col("prediction") == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == F.col(label)).alias("n_correct"),
        F.count_if(p).alias("n_pred_pos"),
        F.count_if(p & y).alias("n_true_pos"),
        F.count_if(y).alias("n_pos"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC", numBins=0
    )
    n_classes = scored.select(label).distinct().count()
    auc = evaluator.evaluate(scored.withColumn(label, F.col(label).cast("double"))) if n_classes == 2 else None

    def ratio(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))

    return counts.select(
        "n_rows",
        ratio("n_correct", "n_rows").alias("accuracy"),
        ratio("n_true_pos", "n_pred_pos").alias("precision"),
        ratio("n_true_pos", "n_pos").alias("recall"),
        F.lit(auc).cast("double").alias("auc"),
    )
