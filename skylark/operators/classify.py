"""Presence prediction from survey checklists with a random forest.

Labels and features are JVM column expressions; the model is
``pyspark.ml``'s random forest, trained with its distributed tree learner.
Scoring counts the trees' votes (a majority vote, ties giving 0.0) by
evaluating every tree as a JVM transformer, so no row goes through Python.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.survey import (feature_value, is_missing_feature, is_unknown,
                                      is_valid_field, label_class, presence_label)
from skylark.functions.text import parse_decimal
from skylark.sources.checklists import FEATURE_FIELDS, MIN_FIELDS, SPECIES_FIELDS

N_FEATURES = len(FEATURE_FIELDS)

#: Forest settings: two classes, 10 trees of depth at most 10, 32 bins,
#: Gini impurity, a square-root-sized feature subset per split.
FOREST_PARAMS = dict(numTrees=10, maxDepth=10, maxBins=32, impurity="gini",
                     featureSubsetStrategy="sqrt")


def _features_raw(records: DataFrame):
    return F.slice("fields", 1, N_FEATURES)


def checklist_rejects(records: DataFrame, check_label: bool = True) -> DataFrame:
    """Data lines training cannot use: ``file_name, line_no, reason, n_fields``.
    Scoring needs no label; ``check_label=False`` gives the lines it cannot use.

    ``short_row``, then ``bad_label`` (not ``?``, ``X``/``x`` or a number),
    then ``bad_feature`` (a feature that is none of those).
    """
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short_row"))
              .when(F.lit(check_label) & ~is_valid_field(F.col("raw_label")), F.lit("bad_label"))
              .when(~F.forall(_features_raw(records), is_valid_field), F.lit("bad_feature")))
    return (records.select("file_name", "line_no", reason.alias("reason"),
                           F.col("n_fields").cast("int").alias("n_fields"))
            .where(F.col("reason").isNotNull()))


def usable_lines(records: DataFrame, check_label: bool = True) -> DataFrame:
    """Data lines that are wide enough and whose label and features parse."""
    ok = (F.col("n_fields") >= MIN_FIELDS) & F.forall(_features_raw(records), is_valid_field)
    if check_label:
        ok = ok & is_valid_field(F.col("raw_label"))
    return records.where(ok)


def labeled_rows(records: DataFrame) -> DataFrame:
    """Usable lines with a known label, as ``... , event_id, label``."""
    return (usable_lines(records).where(~is_unknown(F.col("raw_label")))
            .select("file_name", "line_no", "event_id", "fields",
                    presence_label(F.col("raw_label")).alias("label")))


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``features``: the 30 slot values, missing markers as 0.0."""
    return rows.withColumn("features", F.transform(_features_raw(rows), feature_value))


def label_distribution(records: DataFrame) -> DataFrame:
    """Lines per raw label class (short rows left out)."""
    return (records.where(F.col("n_fields") >= MIN_FIELDS)
            .groupBy(label_class(F.col("raw_label")).alias("label_class"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def missing_feature_rates(records: DataFrame) -> DataFrame:
    """Share of missing markers per feature slot (short rows left out).

    One global aggregate computes all 30 counts in a single pass; the row is
    then unpivoted into one row per slot.
    """
    wide = records.where(F.col("n_fields") >= MIN_FIELDS)
    counts = wide.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.count_if(is_missing_feature(F.col("fields")[i])).alias(f"m{i}")
                        for i in range(N_FEATURES)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(FEATURE_FIELDS[i]).alias("field"),
                 F.col(f"m{i}").alias("n_missing")) for i in range(N_FEATURES)]))
    return (counts.select(stacked.alias("s"), "n_rows")
            .select(F.col("s.slot").alias("slot"), F.col("s.field").alias("field"),
                    F.col("s.n_missing").alias("n_missing"), "n_rows",
                    F.when(F.col("n_rows") > 0, F.col("s.n_missing") / F.col("n_rows")).alias("missing_share")))


def majority_baseline(labeled: DataFrame) -> DataFrame:
    """Accuracy of always predicting the more common label (ties give 0.0)."""
    agg = labeled.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(F.col("label") == 1.0).alias("n_present"))
    absent = F.col("n_rows") - F.col("n_present")
    return agg.select(
        "n_rows", "n_present",
        F.when(F.col("n_present") > absent, F.lit(1.0)).otherwise(F.lit(0.0)).alias("majority_label"),
        F.when(F.col("n_rows") > 0, F.greatest("n_present", absent) / F.col("n_rows")).alias("majority_share"))


def assign_sides(rows: DataFrame, seed: int = 42, test_fraction: float = 0.3,
                 key=("file_name", "line_no")) -> DataFrame:
    """Add ``side``: ``test`` with probability ``test_fraction``, else ``train``.

    The draw is a seeded 64-bit hash of the row key, so the sides do not
    depend on partitioning, row order or cluster size, and the same seed
    gives the same sides.  It is not stratified by label.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("side", F.when(draw < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def to_examples(rows: DataFrame) -> DataFrame:
    """Rows with an ML vector column ``features_vec`` for the learner."""
    return rows.withColumn("features_vec", array_to_vector("features"))


def train_forest(examples: DataFrame, seed: int = 42, **params) -> RandomForestClassificationModel:
    """Fit the forest on ``examples`` (``features`` array and ``label``).

    The examples are persisted for the learner's passes and released after.
    """
    settings = dict(FOREST_PARAMS)
    settings.update(params)
    data = to_examples(examples).select("features_vec", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        learner = RandomForestClassifier(featuresCol="features_vec", labelCol="label",
                                         seed=seed, **settings)
        return learner.fit(data)
    finally:
        data.unpersist()


def predict_votes(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction``: the majority vote of the trees, ties giving 0.0.

    Each tree is applied as a JVM transformer that adds one vote column;
    the votes are summed and the helper columns dropped.
    """
    scored = to_examples(rows)
    vote_cols = []
    for i, tree in enumerate(model.trees):
        name = f"_vote{i}"
        tree = tree.copy()
        tree.setFeaturesCol("features_vec").setPredictionCol(name)
        tree.setRawPredictionCol("").setProbabilityCol("")
        scored = tree.transform(scored)
        vote_cols.append(name)
    votes = sum((F.col(c) for c in vote_cols), F.lit(0.0))
    n_trees = len(vote_cols)
    return (scored.withColumn("prediction",
                              F.when(votes * 2 > n_trees, F.lit(1.0)).otherwise(F.lit(0.0)))
            .drop("features_vec", *vote_cols))


def predict_soft(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (mean of the trees' class-1 probabilities) and
    ``prediction`` (1.0 when it exceeds 0.5)."""
    m = model.copy()
    m.setFeaturesCol("features_vec").setPredictionCol("_soft_prediction")
    m.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    scored = m.transform(to_examples(rows))
    p1 = vector_to_array("_probability")[1]
    return (scored.withColumn("probability", p1)
            .withColumn("prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
            .drop("features_vec", "_soft_prediction", "_probability", "_raw"))


def feature_importances(model: RandomForestClassificationModel, spark) -> DataFrame:
    """The forest's importance of each feature slot, with its source field.

    The 30 numbers are model metadata, not data; they become a small table
    for reporting.
    """
    weights = model.featureImportances.toArray().tolist()
    rows = [(i, FEATURE_FIELDS[i], float(weights[i])) for i in range(N_FEATURES)]
    return spark.createDataFrame(rows, "slot int, field int, importance double")


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def species_seasonality(lines: DataFrame) -> DataFrame:
    """Share of checklists per month that report each species field:
    ``field, month, n_known, n_present, frequency``.

    ``X``, ``x`` and numbers above 0 mean present, other numbers absent; anything
    else is unknown.  The counts of a task are added up before the shuffle, which
    then holds at most twelve rows per species and task.
    """
    number = parse_decimal("count")
    present = F.col("count").isin("X", "x") | (F.coalesce(number, F.lit(0.0)) > 0)
    return (lines.select("month", F.posexplode("species").alias("place", "count"))
            .select("month", "place", present.alias("present"), (present | number.isNotNull()).alias("known"))
            .groupBy((F.col("place") + SPECIES_FIELDS.start).cast("int").alias("field"), "month")
            .agg(F.count_if("known").alias("n_known"), F.count_if("present").alias("n_present"))
            .where(F.col("n_known") > 0)
            .withColumn("frequency", F.col("n_present") / F.col("n_known")))
