"""Streaming jobs over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.text import is_decimal, year_prefix
from skylark.operators import classify as C
from skylark.operators import links as L
from skylark.operators import weather as W
from skylark.plans.forest_jobs import scoring_rows
from skylark.sources.observations import typed_observations
from skylark.streaming.runner import latest_totals, run_until_caught_up, upsert_running_totals, write_batch_outputs

QUARANTINE_SCHEMA = ("station_id string, obs_date string, element string, value string, "
                     "loaded_at timestamp, reason string")


def running_station_summaries(feed_stream: DataFrame, keys: list[str], table_root: str,
                              checkpoint_dir: str) -> None:
    """Keep per-key sums and counts of the streamed feed in a stored table.

    The aggregate is stateful and has no watermark, so a reading counts
    however late it arrives; the state holds one row per key.
    """
    readings = W.temperature_readings(typed_observations(feed_stream))
    if "year" in keys:
        readings = W.yearly_readings(readings)
    totals = W.summarize(readings, keys)
    run_until_caught_up(totals, checkpoint_dir, upsert_running_totals(table_root),
                        output_mode="update")


def current_means(spark: SparkSession, table_root: str, keys: list[str]) -> DataFrame:
    """Means from the stored running totals."""
    types = {"station_id": "string", "year": "int"}
    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), W.SUMMARY_SCHEMA])
    return W.with_means(latest_totals(spark, table_root, keys, schema)).select(*keys, "tmin_avg", "tmax_avg")


def validate_feed(feed_stream: DataFrame, outputs_root: str, checkpoint_dir: str) -> None:
    """Route streamed temperature rows to a ``clean`` output or a ``quarantine``."""
    def derive(batch: DataFrame) -> dict[str, DataFrame]:
        return {"clean": _clean_rows(batch), "quarantine": W.observation_rejects(batch)}

    run_until_caught_up(feed_stream, checkpoint_dir, write_batch_outputs(outputs_root, derive))


def _clean_rows(batch: DataFrame) -> DataFrame:
    """Temperature rows of a batch with a decimal value and a readable year,
    passed on unchanged."""
    return (batch.where(F.col("element").isin("TMIN", "TMAX") & is_decimal("value")
                        & year_prefix("obs_date").isNotNull())
            .select("station_id", "obs_date", "element", "value", "loaded_at"))


def extract_links_stream(dump_stream: DataFrame, outputs_root: str, checkpoint_dir: str) -> None:
    """Parse streamed dump lines into ``records`` and ``rejected`` outputs."""
    def derive(batch: DataFrame) -> dict[str, DataFrame]:
        parsed = L.classify_dump_lines(batch)
        return {"records": parsed.where(F.col("reason").isNull()).select("dump_file", "page", "links"),
                "rejected": parsed.where(F.col("reason").isNotNull()).select("dump_file", "line", "reason")}

    run_until_caught_up(dump_stream, checkpoint_dir, write_batch_outputs(outputs_root, derive))


def score_presence_stream(lines_stream: DataFrame, model_dir: str, outputs_root: str,
                          checkpoint_dir: str) -> None:
    """Score streamed checklist lines with a saved forest into
    ``predictions`` and ``quarantine`` outputs."""
    model = C.load_forest(model_dir)

    def derive(batch: DataFrame) -> dict[str, DataFrame]:
        usable, quarantine = scoring_rows(batch)
        return {"predictions": C.predict_votes(model, usable).select("event_id", "prediction"),
                "quarantine": quarantine}

    run_until_caught_up(lines_stream, checkpoint_dir, write_batch_outputs(outputs_root, derive))
