"""Jobs that update tables incrementally from a stream of trips.

None of these jobs uses a watermark. Trips arrive months late, and a single meter with its clock years
ahead would advance the watermark past all valid trips.
"""

from pyspark.sql import DataFrame

from tripyard.datasets import Dataset
from tripyard.errors import SettingsError
from tripyard.functions.sql import aliased_columns
from tripyard.functions.values import sum_money, normalize_floats
from tripyard.functions.wallclock import hour_start, month_label
from tripyard.jobs.maintenance import write_revision_batch
from tripyard.reports.labels import label_trips
from tripyard.sinks.lake import LakeTable, PartitionedTable
from tripyard.streaming.runner import (
    append_stream,
    apply_batches_once,
    batch_label,
    run_available_now,
)
from tripyard.workspace import materialize_with_metrics


def append_labelled_trips(
    trips_df: DataFrame, zones_df: DataFrame, dataset: Dataset, table: LakeTable
) -> None:
    """Append each incoming trip with its pickup and drop-off labels."""
    append_stream(label_trips(trips_df, zones_df, dataset), table)


def append_deduplicated_trips(
    trips_df: DataFrame, dataset: Dataset, table: PartitionedTable
) -> None:
    """Append the first occurrence of each trip, dropping duplicates no matter how late they arrive.

    ``dropDuplicates`` would shuffle every duplicate of a trip to one task. An aggregation combines them
    before the shuffle, and its state records the batch in which the trip was first seen. The table is
    partitioned by ``load_batch``, so a replayed batch overwrites its own partition.
    """
    new_trips_df = (
        normalize_floats(trips_df.select(*dataset.columns))
        .selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*dataset.columns)
        .agg(
            *aliased_columns(first_seen="min(batch_time)", last_seen="max(batch_time)")
        )
        .filter("first_seen = last_seen")
        .select(*dataset.columns)
    )
    table.open(new_trips_df.selectExpr("*", "'' AS load_batch").schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_df, batch_id)
        table.replace_partitions(
            batch_df.selectExpr("*", f"'{label}' AS load_batch"), label
        )

    run_available_now(
        new_trips_df.writeStream.outputMode("update").foreachBatch(append_batch),
        table,
        large_state=True,
    )


def update_hourly_zone_totals(
    trips_df: DataFrame, dataset: Dataset, table: PartitionedTable
) -> None:
    """Upsert trip counts and revenue per pickup hour and zone into a table partitioned by ``pickup_month``.

    The state has one row per hour and zone. Each batch rewrites only the partitions whose totals
    changed. It writes totals rather than increments, so replays are idempotent.
    """
    totals_df = (
        trips_df.filter(f"{dataset.pickup} IS NOT NULL")
        .groupBy(
            *aliased_columns(hour_start=hour_start(dataset.pickup)), "PULocationID"
        )
        .agg(*aliased_columns(trips="count(*)", total_amount=sum_money("total_amount")))
        .select("*", *aliased_columns(pickup_month=month_label("hour_start")))
    )
    table.open(totals_df.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df, metrics = materialize_with_metrics(
            batch_df, months="collect_set(pickup_month)"
        )
        target_df = table.read()
        join_condition = [
            target_df[key].eqNullSafe(updates_df[key])
            for key in ("hour_start", "PULocationID")
        ]
        unchanged_df = target_df.filter(
            target_df["pickup_month"].isin(metrics["months"])
        ).join(updates_df, join_condition, "anti")
        table.replace_partitions(
            unchanged_df.unionByName(updates_df).repartition(
                len(metrics["months"]) or 1, "pickup_month"
            )
        )

    run_available_now(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch), table
    )


def update_max_tip_by_zone(
    trips_df: DataFrame, dataset: Dataset, table: LakeTable
) -> None:
    """Update each pickup zone's trip count and maximum tip, plus the count and earliest pickup of trips with that tip.

    The target table holds the state: each micro-batch is merged into its one row per zone.
    """
    tips_df = trips_df.filter(
        "PULocationID IS NOT NULL AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)"
    ).select(
        "PULocationID",
        *aliased_columns(
            trips="1L",
            max_tip="tip_amount",
            tied_trips="1L",
            first_pickup=dataset.pickup,
        ),
    )
    table.open(tips_df.schema)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        table.replace(
            _merge_max_tip_summaries(table.read().unionByName(batch_df)), label
        )

    apply_batches_once(tips_df, table, merge_batch)


def _merge_max_tip_summaries(summaries_df: DataFrame) -> DataFrame:
    return (
        summaries_df.groupBy("PULocationID", "max_tip")
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                tied_trips="sum(tied_trips)",
                first_pickup="min(first_pickup)",
            )
        )
        .groupBy("PULocationID")
        .agg(
            *aliased_columns(
                trips="sum(trips)",
                best="max(struct(max_tip, tied_trips, first_pickup))",
            )
        )
        .select("PULocationID", "trips", "best.*")
    )


def upsert_latest_issues(revisions_df: DataFrame, table: PartitionedTable) -> None:
    """Upsert the latest revision of each ``source_month``. Revisions may span batches and arrive out of order.

    The trip table is partitioned by ``source_month`` and ``load_batch``, so each row is written once
    regardless of how many batches its revision spans.
    """
    if table.partition_by != ["source_month", "load_batch"]:
        raise SettingsError(
            f"{table.name} must be divided by source_month and load_batch"
        )
    table.open(revisions_df.selectExpr("*", "'' AS load_batch").schema)
    apply_batches_once(
        revisions_df,
        table,
        lambda batch_df, label: write_revision_batch(batch_df, table, label),
    )
