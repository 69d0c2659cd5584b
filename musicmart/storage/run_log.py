"""Run log of row counts for each job step."""

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musicmart.storage.location import Location

_FOLDER = "control/run_log"
_log = logging.getLogger("musicmart")


def record_counts(
    root: Location, job: str, step: str, counts: Mapping[str, int]
) -> None:
    """Log a step's counts and persist them under the job's output folder."""
    _log.info("%s, %s: %s", job, step, dict(counts))
    entry = {
        "logged_at": datetime.now(timezone.utc).isoformat(),
        "job": job,
        "step": step,
        "counts": dict(counts),
    }
    (root / _FOLDER / f"{uuid.uuid4().hex}.json").write_json(entry)


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return all counts recorded in a folder as ``logged_at``, ``job``, ``step``, ``measure`` and ``value``."""
    entries_df = spark.read.schema(
        "logged_at timestamp, job string, step string, counts map<string, bigint>"
    ).json((Location(spark, folder) / _FOLDER).uri)
    return entries_df.select(
        "logged_at", "job", "step", F.explode("counts").alias("measure", "value")
    )
