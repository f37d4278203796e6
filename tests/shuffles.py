"""Helpers for tracking which shuffles a local Spark session has run and which still have shuffle files."""

from pyspark.sql import SparkSession


def next_shuffle_id(spark: SparkSession) -> int:
    """Allocate a shuffle ID that is greater than all previous IDs and less than all future ones."""
    return spark.sparkContext._jsc.sc().newShuffleId()


def get_unreleased_shuffles(spark: SparkSession, start_id: int) -> list[int]:
    """Return the IDs of shuffles from ``start_id`` onward that have not been released."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    return [
        shuffle_id
        for shuffle_id in range(start_id, next_shuffle_id(spark))
        if tracker.containsShuffle(shuffle_id)
    ]
