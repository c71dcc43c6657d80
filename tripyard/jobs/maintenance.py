"""Deduplicate, merge and upsert trip tables to handle repeated, overlapping and revised source data.

Trips have no primary key. Two rows are duplicates if all their trip columns are equal, treating NaN as null.
"""

from pyspark.sql import DataFrame

from tripyard.datasets import Dataset
from tripyard.functions.sql import aliased_columns
from tripyard.functions.values import sum_money, nan_to_null
from tripyard.jobs.loading import LoadReport, LoadTimer, replace_rows
from tripyard.operators.duplicates import (
    diff_row_counts,
    deduplicate_with_counts,
    find_new_rows,
)
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.sinks.base import Table
from tripyard.sinks.lake import PartitionedTable
from tripyard.workspace import materialize


def dedupe_trips(trips: DataFrame, dataset: Dataset, table: Table) -> LoadReport:
    """Overwrite ``table`` with distinct trips, each with its earliest ``source_month`` and number of ``copies``."""
    timer = LoadTimer()
    deduped_df = deduplicate_with_counts(
        nan_to_null(trips), dataset.columns, "source_month"
    )
    return timer.finish(
        table,
        table.replace(deduped_df.select("source_month", *dataset.columns, "copies")),
    )


def merge_new_trips(revisions: DataFrame, dataset: Dataset, table: Table) -> DataFrame:
    """Insert and return the distinct trips in ``revisions`` that are not already in the table.

    Each trip keeps the ``source_month`` and ``issued_at`` of its earliest revision. Only existing trips
    with a pickup date present in ``revisions`` can match, so the rest of the table is not shuffled.
    """
    timer = LoadTimer()
    pickup_day_expr = f"coalesce(unix_date(date({dataset.pickup})), 0) AS pickup_day"
    pickup_days = Lookup.computed(revisions.selectExpr(pickup_day_expr).distinct())
    existing_df = join_lookup(
        table.open(revisions.schema).selectExpr("*", pickup_day_expr),
        pickup_days,
        ["pickup_day"],
        "semi",
    )
    new_df = find_new_rows(
        nan_to_null(revisions),
        nan_to_null(existing_df),
        dataset.columns,
        ["issued_at", "source_month"],
    )
    inserted_df = materialize(
        new_df.select("source_month", "issued_at", *dataset.columns)
    )
    timer.finish(table, table.append(inserted_df))
    return inserted_df


def load_initial_revisions(trips: DataFrame, table: PartitionedTable) -> LoadReport:
    """Initialize a month-partitioned table with the original data, whose null ``issued_at`` precedes any revision."""
    initial_df = trips.selectExpr(
        "source_month",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "* EXCEPT (source_month)",
    )
    if "load_batch" in table.partition_by:
        initial_df = initial_df.selectExpr("*", "'original' AS load_batch")
    return replace_rows(initial_df, table)


def upsert_months(revisions: DataFrame, table: PartitionedTable) -> LoadReport:
    """Overwrite each month's partition with its latest revision, if that is newer than the stored one.

    Only the affected partitions are read and written. The operation is idempotent.
    """
    timer = LoadTimer()
    newer_revisions = _get_applicable_revisions(
        revisions, table.open(revisions.schema)
    ).narrowed(lambda df: df.filter("is_newer"))
    updates_df = join_lookup(
        nan_to_null(revisions), newer_revisions, ["source_month", "issued_at"], "semi"
    )
    return timer.finish(table, table.replace_partitions(updates_df))


def write_revision_batch(
    batch_df: DataFrame, table: PartitionedTable, batch_label: str
) -> LoadReport:
    """Write a batch of revision rows to their month partitions, with ``load_batch`` set to ``batch_label``.

    Rows from a month's stored revision are added to it, a newer revision replaces it, and older ones are dropped.
    """
    timer = LoadTimer()
    applicable_revisions = _get_applicable_revisions(batch_df, table.read())
    updates_df = join_lookup(
        nan_to_null(batch_df),
        applicable_revisions,
        ["source_month", "issued_at"],
        "semi",
    )
    labelled_df = updates_df.selectExpr("*", f"'{batch_label}' AS load_batch")
    return timer.finish(
        table,
        table.replace_partitions(
            labelled_df,
            batch_label,
            clear=applicable_revisions.measures["outdated_months"],
        ),
    )


def _get_applicable_revisions(revisions: DataFrame, target_df: DataFrame) -> Lookup:
    """Return each month's latest revision with an ``is_newer`` flag, unless ``target_df`` has a later one."""
    # There are only twelve values per year. Using them as literals prunes partitions before any files are listed.
    months = [
        month for (month,) in revisions.select("source_month").distinct().collect()
    ]
    existing_df = target_df.filter(target_df["source_month"].isin(months))
    return Lookup.computed(
        revisions.selectExpr("source_month", "issued_at", "NULL AS held_issue")
        .union(existing_df.selectExpr("source_month", "NULL", "issued_at"))
        .groupBy("source_month")
        .agg(*aliased_columns(issued_at="max(issued_at)", held_issue="max(held_issue)"))
        .filter("held_issue IS NULL OR issued_at >= held_issue")
        .selectExpr(
            "source_month", "issued_at", "NOT issued_at <=> held_issue AS is_newer"
        ),
        outdated_months="collect_set(if(is_newer, source_month, NULL))",
    )


def describe_months(trips: DataFrame) -> DataFrame:
    """Return the trip count, total tips and total revenue for each month and stored revision."""
    aggregates = aliased_columns(
        trips="count(*)",
        tip_amount=sum_money("tip_amount"),
        total_amount=sum_money("total_amount"),
    )
    return trips.groupBy("source_month", "issued_at").agg(*aggregates)


def get_current_rows(trips: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the current source data: each month's latest revision, or its original rows if never revised."""
    latest_revisions = _get_latest_revisions(revisions)
    revised_df = join_lookup(
        revisions, latest_revisions, ["source_month", "issued_at"], "semi"
    ).drop("issued_at")
    return join_lookup(trips, latest_revisions, ["source_month"], "anti").unionByName(
        revised_df
    )


def diff_latest_revisions(
    trips: DataFrame, revisions: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return trips whose row counts differ between each loaded month and its latest revision."""
    latest_revisions = _get_latest_revisions(revisions)
    before_df = join_lookup(trips, latest_revisions, ["source_month"], "semi")
    after_df = join_lookup(
        revisions, latest_revisions, ["source_month", "issued_at"], "semi"
    )
    changes = diff_row_counts(
        nan_to_null(before_df),
        nan_to_null(after_df),
        [*dataset.columns, "source_month"],
    )
    return changes.select(
        "source_month", *dataset.columns, "copies_before", "copies_after"
    )


def _get_latest_revisions(revisions: DataFrame) -> Lookup:
    return Lookup.computed(
        revisions.groupBy("source_month").agg(
            *aliased_columns(issued_at="max(issued_at)")
        )
    )
