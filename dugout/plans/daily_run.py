"""The day's whole job: ingest what has landed, then rebuild the warehouse from it.

``<root>/raw`` holds the raw tables and ``<root>/models`` the published models
and the player history, which every run continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators.ingest import IngestParams
from dugout.plans.ingest_run import run_ingest
from dugout.plans.raw_store import read_raw_tables
from dugout.plans.warehouse import BuildResult, build_next


def models_dir(root: str) -> str:
    return f"{root}/models"


def daily_run(spark: SparkSession, root: str, schedule_files: DataFrame, boxscore_files: DataFrame,
              params: IngestParams, team_id: int) -> BuildResult:
    """One day's run.

    A failed ingest raises before anything is built and leaves all tables as
    they were; an ingest that finds no games is followed by a build.
    """
    run_ingest(spark, f"{root}/raw", schedule_files, boxscore_files, params)
    return build_next(spark, read_raw_tables(spark, f"{root}/raw"), models_dir(root), params.run_ts, team_id)
