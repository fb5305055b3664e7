"""An append-only log of numbered JSON records in a folder. The latest record is the current state."""

import json

from pyspark.sql import SparkSession

from tillhouse.sources import files


def read_latest_record(spark: SparkSession, folder: str) -> dict | None:
    """Return the highest-numbered record, or None if the log is empty."""
    path = files.find_last_match(spark, f"{folder}/*.json")
    return json.loads(files.read_text(spark, path)) if path else None


def add_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Write a record to a file named by its 'number'. Raises FileExistsError if that number already exists."""
    files.create_text(
        spark, f"{folder}/{record['number']:010d}.json", json.dumps(record, indent=2)
    )
