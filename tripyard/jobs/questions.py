"""Run two common analytical queries against named tables."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.datasets import get_trip_dataset
from tripyard.reports.labels import label_trips
from tripyard.reports.tips import max_tip_dropoffs


def show_labelled_trips(
    spark: SparkSession,
    trips_table: str,
    zones_table: str,
    kind: str = "yellow",
    limit: int = 100,
) -> DataFrame:
    """Return up to ``limit`` arbitrary trips with readable zone labels. The scan stops once the limit is reached."""
    return label_trips(
        spark.table(trips_table), spark.table(zones_table), get_trip_dataset(kind)
    ).limit(limit)


def show_max_tip_dropoffs(
    spark: SparkSession,
    trips_table: str,
    zones_table: str,
    zone: str,
    within_zone: bool = False,
) -> DataFrame:
    """Return drop-offs of the highest-tip trips for ``zone``; see :func:`tripyard.reports.tips.max_tip_dropoffs`."""
    return max_tip_dropoffs(
        spark.table(trips_table), spark.table(zones_table), zone, within_zone
    )
