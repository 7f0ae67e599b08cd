"""Whole presence-prediction jobs: train and save a forest, then score."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import classify as C
from skylark.sinks.text import write_ordered_csv
from skylark.sources.checklists import checklist_records, species_lines

#: Header of the prediction file: the event id and the label species' column.
PREDICTION_HEADER = ("SAMPLING_EVENT_ID", "SAW_AGELAIUS_PHOENICEUS")


def stage_split_examples(lines: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Labelled feature rows with their side, computed once and stored."""
    rows = C.assign_sides(C.with_features(C.labeled_rows(checklist_records(lines))), seed)
    (rows.select("file_name", "line_no", "event_id", "label", "features", "side")
     .write.mode("errorifexists").parquet(path))
    return lines.sparkSession.read.parquet(path)


def train_presence_forest_job(lines: DataFrame, work_dir: str, seed: int = 42) -> DataFrame:
    """Train on the 70% side, report held-out figures, save the model.

    Writes ``<work_dir>/quarantine`` (rejected lines with reasons),
    ``<work_dir>/examples`` (the split rows) and ``<work_dir>/model``.
    Returns one row: ``n_train, n_test, n_errors, accuracy``.
    """
    C.checklist_rejects(checklist_records(lines)).write.mode("errorifexists").parquet(
        f"{work_dir}/quarantine")
    examples = stage_split_examples(lines, f"{work_dir}/examples", seed)
    model = C.train_forest(examples.where(F.col("side") == "train"), seed=seed)
    model.write().save(f"{work_dir}/model")
    scored = C.predict_votes(model, examples.where(F.col("side") == "test"))
    test = scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.count_if(F.col("prediction") != F.col("label")).alias("n_errors"))
    train = examples.where(F.col("side") == "train").agg(F.count(F.lit(1)).alias("n_train"))
    return train.crossJoin(test).select(
        "n_train", "n_test", "n_errors",
        F.when(F.col("n_test") > 0, 1.0 - F.col("n_errors") / F.col("n_test")).alias("accuracy"))


def holdout_predictions(work_dir: str, spark) -> DataFrame:
    """Test-side rows of a trained run with label and majority-vote prediction."""
    examples = spark.read.parquet(f"{work_dir}/examples")
    model = C.load_forest(f"{work_dir}/model")
    return (C.predict_votes(model, examples.where(F.col("side") == "test"))
            .select("file_name", "line_no", "event_id", "label", "prediction"))


def scoring_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scorable lines with features, and the quarantined rest with reasons."""
    records = checklist_records(lines)
    usable = C.with_features(C.usable_lines(records, check_label=False))
    quarantine = C.checklist_rejects(records, check_label=False)
    return usable, quarantine


def predict_presence_job(model_dir: str, lines: DataFrame, out_dir: str,
                         single_file: bool = True) -> DataFrame:
    """Score unlabelled lines with a saved forest and write one CSV.

    Writes ``<out_dir>/predictions`` (CSV with the header
    ``SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS``, rows by event id) and
    ``<out_dir>/quarantine``.  Returns ``event_id, prediction``.
    """
    model = C.load_forest(model_dir)
    usable, quarantine = scoring_rows(lines)
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    predictions = C.predict_votes(model, usable).select("event_id", "prediction")
    out = predictions.select(F.col("event_id").alias(PREDICTION_HEADER[0]),
                             F.col("prediction").alias(PREDICTION_HEADER[1]))
    write_ordered_csv(out, f"{out_dir}/predictions", [PREDICTION_HEADER[0]], single_file)
    return (lines.sparkSession.read.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .schema(f"{PREDICTION_HEADER[0]} string, {PREDICTION_HEADER[1]} double")
            .csv(f"{out_dir}/predictions")
            # The reader takes an empty id for a missing one; ids are never missing.
            .select(F.coalesce(F.col(PREDICTION_HEADER[0]), F.lit("")).alias("event_id"),
                    F.col(PREDICTION_HEADER[1]).alias("prediction")))


def predict_presence_soft(model_dir: str, lines: DataFrame) -> DataFrame:
    """Score with averaged tree probabilities: ``event_id, probability, prediction``."""
    model = C.load_forest(model_dir)
    usable, _ = scoring_rows(lines)
    return C.predict_soft(model, usable).select("event_id", "probability", "prediction")


def threshold_metrics(work_dir: str, spark: SparkSession, percents: Sequence[int] = range(10, 100, 10)) -> DataFrame:
    """Precision and recall of a trained run on its test side, per threshold.

    A row is predicted present when its probability is above the threshold.  All
    thresholds are counted in one pass over the scored rows.
    """
    examples = spark.read.parquet(f"{work_dir}/examples").where(F.col("side") == "test")
    scored = C.predict_soft(C.load_forest(f"{work_dir}/model"), examples)
    present = F.col("label") == 1.0
    counts = []
    for percent in percents:
        above = F.col("probability") > percent / 100
        counts.append(F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count_if(above & present).alias("true_pos"), F.count_if(above & ~present).alias("false_pos"),
            F.count_if(~above & present).alias("false_neg"), F.count_if(~above & ~present).alias("true_neg")))
    table = scored.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))
    return table.select(
        "*", F.try_divide("true_pos", F.col("true_pos") + F.col("false_pos")).alias("precision"),
        F.try_divide("true_pos", F.col("true_pos") + F.col("false_neg")).alias("recall"))


#: Numbers of trees and depths that are compared.
FOREST_SETTINGS = [(trees, depth) for trees in (10, 30) for depth in (5, 10)]


def tune_presence_forest_job(lines: DataFrame, work_dir: str, seed: int = 42, folds: int = 3,
                             settings: Sequence[tuple[int, int]] = FOREST_SETTINGS) -> DataFrame:
    """Compare forest settings by cross-validation and save the best model.

    The training side is dealt into seeded folds, the same for all settings, and
    each fold is predicted by a forest trained on the others.  The setting with the
    most correct predictions wins; ties go to fewer trees, then to less depth.  Its
    forest is trained again on the whole training side, measured on the test side
    and saved as ``<work_dir>/model``.

    Returns ``n_trees, max_depth, cv_accuracy, is_best, test_accuracy``.
    """
    spark = lines.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), "file_name", "line_no"), F.lit(folds))
    examples = stage_split_examples(lines, f"{work_dir}/examples", seed).withColumn("fold", fold)
    train, test = (examples.where(F.col("side") == side) for side in ("train", "test"))

    def accuracy(scored: DataFrame) -> float | None:
        return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]

    def cross_validated(trees: int, depth: int) -> float | None:
        scored = [C.predict_votes(C.train_forest(train.where(F.col("fold") != k), seed=seed, numTrees=trees, maxDepth=depth),
                                  train.where(F.col("fold") == k)) for k in range(folds)]
        return accuracy(reduce(DataFrame.unionByName, scored))

    found = {setting: cross_validated(*setting) for setting in settings}
    best = min(found, key=lambda s: (-(found[s] or 0.0), s))
    model = C.train_forest(train, seed=seed, numTrees=best[0], maxDepth=best[1])
    model.write().save(f"{work_dir}/model")
    tested = accuracy(C.predict_votes(model, test))
    rows = [(*s, found[s], s == best, tested if s == best else None) for s in settings]
    return spark.createDataFrame(
        rows, "n_trees int, max_depth int, cv_accuracy double, is_best boolean, test_accuracy double")


def species_seasonality_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """In which months each species is reported, over all checklists.

    Writes ``<out_dir>/quarantine``: data lines that are short or name no month,
    with the reason.  Returns ``field, month, n_known, n_present, frequency``.
    """
    lines = species_lines(lines)
    reason = F.when(~F.col("complete"), F.lit("short_row")).when(F.col("month").isNull(), F.lit("bad_month"))
    (lines.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return C.species_seasonality(lines.where(reason.isNull()))
