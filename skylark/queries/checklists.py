"""Survey and forest queries over ``checklists.parquet`` and
``scoring_checklists.parquet``.  Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylark.operators import classify as C
from skylark.plans import forest_jobs as J
from skylark.session import fresh_folder
from skylark.sources.checklists import checklist_records
from skylark.sources.checklists import read_checklists as project
from skylark.tables import read_table

#: The forest and the split use this seed unless told otherwise.
SEED = 42


def labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "checklists").select("file_name", "line_no", "line")


def scoring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_checklists").select("file_name", "line_no", "line")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checklist_records(labelled_lines(spark, tables_dir))


def read_checklists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines by position: id, raw label and the 31 projected fields."""
    return project(labelled_lines(spark, tables_dir))


def checklist_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled lines training cannot use, with the reason."""
    return C.checklist_rejects(_records(spark, tables_dir))


def labeled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines with a known presence label."""
    return C.labeled_rows(_records(spark, tables_dir)).select("file_name", "line_no", "event_id", "label")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled lines with their 30 feature values."""
    return (C.with_features(C.labeled_rows(_records(spark, tables_dir)))
            .select("file_name", "line_no", "event_id", "label", "features"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/30 assignment of labelled lines."""
    return (C.assign_sides(C.labeled_rows(_records(spark, tables_dir)), SEED)
            .select("file_name", "line_no", "event_id", "side"))


def majority_baseline_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting the more common label."""
    return C.majority_baseline(C.labeled_rows(_records(spark, tables_dir)))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per raw label class."""
    return C.label_distribution(_records(spark, tables_dir))


def missing_feature_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share per feature slot."""
    return C.missing_feature_rates(_records(spark, tables_dir))


def _trained(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    work = fresh_folder(spark, "presence-forest")
    figures = J.train_presence_forest_job(labelled_lines(spark, tables_dir), work, SEED)
    return work, figures


def train_presence_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, report held-out accuracy, save the model."""
    return _trained(spark, tables_dir)[1]


def forest_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-side rows with label and the forest's prediction."""
    work, _ = _trained(spark, tables_dir)
    return J.holdout_predictions(work, spark)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each of the 30 feature slots in the trained forest."""
    work, _ = _trained(spark, tables_dir)
    return C.feature_importances(C.load_forest(f"{work}/model"), spark)


def predict_presence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save, then load the model and score the unlabelled lines."""
    work, _ = _trained(spark, tables_dir)
    return J.predict_presence_job(f"{work}/model", scoring_lines(spark, tables_dir), f"{work}/scored")


def predict_presence_soft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with averaged tree probabilities."""
    work, _ = _trained(spark, tables_dir)
    return J.predict_presence_soft(f"{work}/model", scoring_lines(spark, tables_dir))


def presence_threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall on held-out rows at nine probability thresholds."""
    work, _ = _trained(spark, tables_dir)
    return J.threshold_metrics(work, spark)


def tune_presence_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: compare forest settings by cross-validation, save the best model."""
    return J.tune_presence_forest_job(labelled_lines(spark, tables_dir), fresh_folder(spark, "tuned-forest"), SEED)


def species_seasonality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: the share of checklists that report each species, by month."""
    return J.species_seasonality_job(labelled_lines(spark, tables_dir), fresh_folder(spark, "species-seasonality"))


LABEL_DISTRIBUTION_SQL = r"""
WITH rows AS (
  SELECT string_split(line, ',') AS f FROM checklists WHERE line_no <> 0
)
SELECT CASE
         WHEN f[27] = '?' THEN 'unknown'
         WHEN upper(f[27]) = 'X' THEN 'present_uncounted'
         WHEN regexp_matches(f[27], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND CAST(f[27] AS DOUBLE) > 0 THEN 'counted'
         WHEN regexp_matches(f[27], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'absent'
         ELSE 'invalid' END AS label_class,
       count(*) AS n_rows
FROM rows WHERE len(f) >= 1102 GROUP BY 1"""


def streaming_presence_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled lines scored as a stream with the saved forest."""
    from skylark.streaming.jobs import score_presence_stream
    from skylark.streaming.runner import read_output, table_stream
    work, _ = _trained(spark, tables_dir)
    schema = read_table(spark, tables_dir, "scoring_checklists").schema
    stream = table_stream(spark, tables_dir, "scoring_checklists", schema)
    score_presence_stream(stream, f"{work}/model", f"{work}/stream/outputs", f"{work}/stream/checkpoint")
    return read_output(spark, f"{work}/stream/outputs", "predictions", "event_id string, prediction double")


_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_FEATURE_FIELDS = (2, 3, 4, 5, 6, 7, 12, 13, 14, 16, 955, 956, 957, 958, 960, 962, 963, 966, 967,
                   1090, 1091, 1092, 1093, 1094, 1095, 1096, 1097, 1098, 1099, 1100)


def _valid(expr: str) -> str:
    return f"({expr} IN ('?', 'X', 'x') OR coalesce(regexp_matches({expr}, {_DECIMAL}), false))"


#: Data lines split by position (DuckDB lists count from 1), with reasons.
CHECKLIST_LINES_CTE = f"""
WITH split AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM checklists WHERE line_no <> 0
),
checked_lines AS (
  SELECT file_name, line_no, f, len(f) AS n_fields,
         CASE WHEN len(f) < 1102 THEN 'short_row'
              WHEN NOT {_valid('f[27]')} THEN 'bad_label'
              WHEN NOT ({' AND '.join(_valid(f'f[{p + 1}]') for p in _FEATURE_FIELDS)}) THEN 'bad_feature'
         END AS reason
  FROM split
),
labelled AS (
  SELECT file_name, line_no, f[1] AS event_id, f,
         CASE WHEN upper(f[27]) = 'X' OR CAST(f[27] AS DOUBLE) > 0 THEN 1.0 ELSE 0.0 END AS label
  FROM checked_lines WHERE reason IS NULL AND f[27] <> '?'
)"""

CHECKLIST_REJECTS_SQL = CHECKLIST_LINES_CTE + """
SELECT file_name, line_no, reason, n_fields FROM checked_lines WHERE reason IS NOT NULL"""

LABELED_ROWS_SQL = CHECKLIST_LINES_CTE + """
SELECT file_name, line_no, event_id, label FROM labelled"""

FEATURE_VECTORS_SQL = CHECKLIST_LINES_CTE + f"""
SELECT file_name, line_no, event_id, label,
       [{', '.join(f"CASE WHEN f[{p + 1}] IN ('?', 'X', 'x') THEN 0.0 ELSE CAST(f[{p + 1}] AS DOUBLE) END" for p in _FEATURE_FIELDS)}] AS features
FROM labelled"""

MAJORITY_BASELINE_ACCURACY_SQL = CHECKLIST_LINES_CTE + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = 1.0) AS n_present,
       CASE WHEN count(*) FILTER (WHERE label = 1.0) > count(*) FILTER (WHERE label = 0.0) THEN 1.0 ELSE 0.0 END
         AS majority_label,
       CASE WHEN count(*) > 0 THEN greatest(count(*) FILTER (WHERE label = 1.0),
                                            count(*) FILTER (WHERE label = 0.0)) / count(*) END AS majority_share
FROM labelled"""

READ_CHECKLISTS_SQL = CHECKLIST_LINES_CTE + f"""
SELECT file_name, line_no, f[1] AS event_id, f[27] AS raw_label,
       [{', '.join(f'f[{p + 1}]' for p in _FEATURE_FIELDS + (1101,))}] AS fields
FROM checked_lines WHERE n_fields >= 1102"""

SPECIES_SEASONALITY_SQL = f"""
WITH fields AS (
  SELECT string_split(line, ',') AS f FROM checklists WHERE line_no <> 0
),
months AS (
  SELECT f, TRY_CAST(f[6] AS DOUBLE) AS month FROM fields WHERE len(f) >= 1102 AND regexp_matches(f[6], {_DECIMAL})
),
counts AS (
  SELECT unnest(range(19, 955)) AS field, month, unnest(f[20:955]) AS v
  FROM months WHERE month BETWEEN 1 AND 12 AND month = floor(month)
),
known AS (
  SELECT field, month, v IN ('X', 'x') OR TRY_CAST(v AS DOUBLE) > 0 AS present
  FROM counts WHERE v IN ('X', 'x') OR regexp_matches(v, {_DECIMAL})
)
SELECT CAST(field AS INTEGER) AS field, CAST(month AS INTEGER) AS month, count(*) AS n_known,
       count(*) FILTER (present) AS n_present, count(*) FILTER (present) / count(*) AS frequency
FROM known GROUP BY 1, 2"""
