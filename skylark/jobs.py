"""Whole jobs on raw input files, by name, for the command line.

Every job takes ``(spark, input_path, output_folder, model_folder)`` and returns
what it wrote.  Input paths may be files, folders or patterns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skylark.plans import forest_jobs, link_jobs, weather_jobs
from skylark.sources.checklists import read_checklist_files
from skylark.sources.observations import read_feed_csv
from skylark.sources.page_dump import read_dump_files


def station_means(spark: SparkSession, source: str, output: str, model: str | None = None) -> DataFrame:
    """Mean temperatures per station from feed CSV files."""
    return weather_jobs.station_means_job(read_feed_csv(spark, source), output)


def station_series(spark: SparkSession, source: str, output: str, model: str | None = None) -> DataFrame:
    """Yearly means per station from feed CSV files."""
    return weather_jobs.station_series_job(read_feed_csv(spark, source), output)


def rank_pages(spark: SparkSession, source: str, output: str, model: str | None = None) -> DataFrame:
    """The 100 best pages of a dump (text or ``.bz2`` files)."""
    return link_jobs.rank_pages_job(read_dump_files(spark, source), output)


def train_presence(spark: SparkSession, source: str, output: str, model: str | None = None) -> DataFrame:
    """A forest from labelled checklist CSV files; saved as ``<output>/model``."""
    return forest_jobs.train_presence_forest_job(read_checklist_files(spark, source), output)


def predict_presence(spark: SparkSession, source: str, output: str, model: str | None = None) -> DataFrame:
    """Predictions of a saved forest for checklist CSV files."""
    if model is None:
        raise SystemExit("predict-presence needs --model, the folder of a saved forest")
    return forest_jobs.predict_presence_job(model, read_checklist_files(spark, source), output)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "station-means": station_means,
    "station-series": station_series,
    "rank-pages": rank_pages,
    "train-presence": train_presence,
    "predict-presence": predict_presence,
}
