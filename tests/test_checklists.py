import math
from collections import Counter

import glob

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from skylark.operators import classify as C
from skylark.plans import forest_jobs as J
from skylark.queries import checklists as Q
from skylark.sources.checklists import FEATURE_FIELDS, checklist_records, read_checklists
from tests.helpers import rows_of, sql_rows

N_FIELDS = 1110


def make_line(event_id, label, values):
    fields = ["0"] * N_FIELDS
    fields[0] = event_id
    fields[26] = label
    for pos, val in values.items():
        fields[pos] = val
    return ",".join(fields)


# Made-up survey lines: the rows of the golden table plus odd ones (a short
# line, a bad label, a bad feature) and a header line that is never data.
LINES = [
    ("f1", 0, "SAMPLING_EVENT_ID,LOC_ID,..."),
    ("f1", 1, make_line("E1", "3", {2: "42.5", 1100: "7", 1101: "9"})),
    ("f1", 2, make_line("E2", "X", {2: "?", 3: "-71"})),
    ("f1", 3, make_line("E3", "x", {12: "X", 13: "x"})),
    ("f2", 0, make_line("HEADER", "3", {})),
    ("f2", 1, make_line("E4", "0", {955: "1.5"})),
    ("f2", 2, make_line("E5", "?", {16: "2"})),
    ("f2", 3, "E6,short,line"),
    ("f2", 4, make_line("E7", "many", {})),
    ("f2", 5, make_line("E8", "1", {4: "n/a"})),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_raw_files_keep_line_numbers(spark, tables, scratch):
    from skylark.sources.checklists import read_checklist_files
    table = Q.labelled_lines(spark, tables)
    expected = []
    for name in sorted(r["file_name"] for r in table.select("file_name").distinct().collect()):
        rows = sorted((r["line_no"], r["line"]) for r in table.where(F.col("file_name") == name).collect())
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("\n".join(line for _, line in rows) + "\n")
        expected += [(name, n, line) for n, line in rows]
    # Small splits force every file across several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_checklist_files(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in got) == sorted(expected)


def test_positions():
    assert len(FEATURE_FIELDS) == 30
    assert FEATURE_FIELDS[:10] == (2, 3, 4, 5, 6, 7, 12, 13, 14, 16)
    assert FEATURE_FIELDS[-1] == 1100


def test_read_skips_headers_and_short_rows(lines):
    rows = {r["event_id"]: r for r in read_checklists(lines).collect()}
    assert "HEADER" not in rows and "E6" not in rows
    assert len(rows["E1"]["fields"]) == 31 and rows["E1"]["fields"][-1] == "9"


def test_rejects(lines):
    got = {(r["file_name"], r["line_no"]): (r["reason"], r["n_fields"])
           for r in C.checklist_rejects(checklist_records(lines)).collect()}
    assert got == {("f2", 3): ("short_row", 3), ("f2", 4): ("bad_label", N_FIELDS),
                   ("f2", 5): ("bad_feature", N_FIELDS)}


def test_labels_and_vectors(lines):
    rows = {r["event_id"]: r for r in C.with_features(C.labeled_rows(checklist_records(lines))).collect()}
    assert set(rows) == {"E1", "E2", "E3", "E4"}
    expected = {"E1": (1.0, {0: 42.5, 29: 7.0}), "E2": (1.0, {1: -71.0}),
                "E3": (1.0, {}), "E4": (0.0, {10: 1.5})}
    for event, (label, slots) in expected.items():
        assert rows[event]["label"] == label
        vector = rows[event]["features"]
        assert len(vector) == 30
        assert {i: v for i, v in enumerate(vector) if v != 0.0} == slots


def test_scoring_keeps_unknown_labels(lines):
    usable, quarantine = J.scoring_rows(lines)
    assert {r["event_id"] for r in usable.collect()} == {"E1", "E2", "E3", "E4", "E5", "E7"}
    assert {r["reason"] for r in quarantine.collect()} == {"short_row", "bad_feature"}


def test_split_is_seeded_and_complete(spark, tables):
    a = Q.train_test_split(spark, tables)
    b = Q.train_test_split(spark, tables)
    assert rows_of(a) == rows_of(b)
    n = a.count()
    assert n == Q.labeled_rows(spark, tables).count()
    n_test = a.where(F.col("side") == "test").count()
    assert abs(n_test - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1


def test_label_distribution_matches_sql(spark, tables, duck):
    assert rows_of(Q.label_distribution(spark, tables)) == sql_rows(duck, Q.LABEL_DISTRIBUTION_SQL)


def test_missing_rates_brute_force(spark, tables):
    recs = checklist_records(Q.labelled_lines(spark, tables)).where("n_fields >= 1102").collect()
    got = {r["slot"]: (r["field"], r["n_missing"], r["n_rows"]) for r in Q.missing_feature_rates(spark, tables).collect()}
    for slot in range(30):
        missing = sum(1 for r in recs if r["fields"][slot] in ("?", "X", "x"))
        assert got[slot] == (FEATURE_FIELDS[slot], missing, len(recs))


def test_majority_baseline(spark, tables):
    labels = [r["label"] for r in Q.labeled_rows(spark, tables).collect()]
    row = Q.majority_baseline_accuracy(spark, tables).collect()[0]
    present = sum(1 for x in labels if x == 1.0)
    assert (row["n_rows"], row["n_present"]) == (len(labels), present)
    assert row["majority_share"] == pytest.approx(max(present, len(labels) - present) / len(labels))


def test_forest_votes_and_reload(spark, data_root, scratch):
    tables = f"{data_root}/sf0.1"
    figures = J.train_presence_forest_job(Q.labelled_lines(spark, tables), scratch, seed=3).collect()[0]
    examples = spark.read.parquet(f"{scratch}/examples")
    assert figures["n_train"] + figures["n_test"] == examples.count()
    test = examples.where(F.col("side") == "test")
    share = test.agg(F.avg("label")).collect()[0][0]
    assert figures["accuracy"] > max(share, 1 - share)

    model = C.load_forest(f"{scratch}/model")
    scored = C.predict_votes(model, test).collect()
    # The vote is a count over the trees, ties going to 0.0.
    for r in scored[:50]:
        votes = sum(t.predict(Vectors.dense(r["features"])) for t in model.trees)
        assert r["prediction"] == (1.0 if votes * 2 > len(model.trees) else 0.0)
    assert sum(1 for r in scored if r["prediction"] != r["label"]) == figures["n_errors"]

    importance = C.feature_importances(model, spark).collect()
    assert [r["field"] for r in importance] == list(FEATURE_FIELDS)
    assert sum(r["importance"] for r in importance) == pytest.approx(1.0)

    out = J.predict_presence_job(f"{scratch}/model", Q.scoring_lines(spark, tables), f"{scratch}/scored")
    again = J.predict_presence_job(f"{scratch}/model", Q.scoring_lines(spark, tables), f"{scratch}/scored2")
    assert rows_of(out) == rows_of(again)
    files = glob.glob(f"{scratch}/scored/predictions/*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        text = fh.read().splitlines()
    assert text[0] == "SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS"
    ids = [line.split(",")[0] for line in text[1:]]
    assert ids == sorted(ids) and {line.split(",")[1] for line in text[1:]} <= {"0.0", "1.0"}


def test_species_seasonality_matches_sql(spark, tables, duck):
    assert rows_of(Q.species_seasonality_job(spark, tables)) == sql_rows(duck, Q.SPECIES_SEASONALITY_SQL)


def test_seasonality_quarantines_lines_without_a_month(spark, scratch):
    lines = [("f", 0, "header"), ("f", 1, make_line("A", "1", {5: "3", 19: "X", 20: "?", 21: "-1"})),
             ("f", 2, make_line("B", "1", {5: "3.0", 19: "0", 20: "n/a", 21: "2.5"})),
             ("f", 3, make_line("C", "1", {5: "13"})), ("f", 4, make_line("D", "1", {5: "1.5"})), ("f", 5, "E,1,2,3,4,5")]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = J.species_seasonality_job(table, f"{scratch}/months").where("field < 22")
    assert rows_of(found) == [(19, 3, 2, 1, 0.5), (21, 3, 2, 1, 0.5)]
    rejected = spark.read.parquet(f"{scratch}/months/quarantine")
    assert rows_of(rejected) == [("f", 3, "bad_month"), ("f", 4, "bad_month"), ("f", 5, "short_row")]


@pytest.fixture(scope="module")
def trained(spark, data_root):
    """A forest trained on the large table, with its working folder."""
    work, figures = Q._trained(spark, f"{data_root}/sf0.1")
    return work, figures.collect()[0]


def test_thresholds_match_the_scored_rows(spark, trained):
    work, figures = trained
    examples = spark.read.parquet(f"{work}/examples").where("side = 'test'")
    scored = [(r.probability, r.label) for r in C.predict_soft(C.load_forest(f"{work}/model"), examples).collect()]
    assert len(scored) == figures.n_test
    rows = J.threshold_metrics(work, spark).collect()
    assert [r.threshold_pct for r in rows] == list(range(10, 100, 10))
    for r in rows:
        above = Counter((p > r.threshold_pct / 100, label) for p, label in scored)
        assert (r.true_pos, r.false_pos, r.false_neg, r.true_neg) == (
            above[True, 1.0], above[True, 0.0], above[False, 1.0], above[False, 0.0])
        assert r.recall == r.true_pos / (r.true_pos + r.false_neg)


def test_soft_votes_average_the_trees(spark, trained):
    model = C.load_forest(f"{trained[0]}/model")
    examples = spark.read.parquet(f"{trained[0]}/examples").limit(40)
    for r in C.predict_soft(model, examples).collect():
        shares = [tree.predictProbability(Vectors.dense(r.features))[1] for tree in model.trees]
        assert r.probability == pytest.approx(sum(shares) / len(shares))
        assert r.prediction == float(r.probability > 0.5)


def test_held_out_predictions_agree_with_the_figures(spark, trained):
    work, figures = trained
    held_out = J.holdout_predictions(work, spark)
    assert held_out.count() == figures.n_test
    assert held_out.where("label <> prediction").count() == figures.n_errors


def test_predictions_keep_event_ids(spark, trained, scratch):
    ids = [" S1", "S2 ", "", " ", 'S"3', "S4"]
    lines = [("f", 0, "header"), *(("f", i, make_line(e, "?", {})) for i, e in enumerate(ids, 1))]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    found = J.predict_presence_job(f"{trained[0]}/model", table, f"{scratch}/ids")
    assert sorted(r.event_id for r in found.collect()) == sorted(ids)


def test_streamed_scores_equal_batch_scores(spark, tables):
    assert rows_of(Q.streaming_presence_scoring(spark, tables)) == rows_of(Q.predict_presence_job(spark, tables))


def test_tuning_saves_the_best_forest(spark, tables, scratch):
    settings = [(2, 2), (1, 1)]
    table = Q.labelled_lines(spark, tables)
    runs = [J.tune_presence_forest_job(table, f"{scratch}/run{i}", settings=settings).collect() for i in range(2)]
    assert runs[0] == runs[1]
    best = [r for r in runs[0] if r.is_best]
    assert len(best) == 1 and best[0].cv_accuracy == max(r.cv_accuracy for r in runs[0])
    assert [r.test_accuracy is not None for r in runs[0]] == [r.is_best for r in runs[0]]
    assert C.load_forest(f"{scratch}/run0/model").getNumTrees == best[0].n_trees
