"""Incrementally backfill historical fleet CSV and Parquet files from an unreliable server into one table.

Each run writes its trips and then its ledger entries, both partitioned by run number. The ledger is
the source of truth for completed runs. If a run fails between the two writes, the next run reuses
its number and overwrites that trips partition, so no file is ever loaded twice.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StructType

from tripyard.datasets import TEXT, Dataset, build_schema
from tripyard.functions.sql import literal, aliased_columns
from tripyard.functions.values import sum_money, nan_to_null
from tripyard.jobs.loading import LoadReport, LoadTimer
from tripyard.operators.joins import Lookup, join_lookup
from tripyard.operators.numbering import number_rows
from tripyard.operators.unions import union_all
from tripyard.session import run_concurrently
from tripyard.sinks.lake import Lake, PartitionedTable
from tripyard.sinks.lease import acquire_lease
from tripyard.sources import responses as logged
from tripyard.sources import transfer
from tripyard.sources.csv_scan import scan_csv
from tripyard.sources.downloads import MAX_ATTEMPTS, Opener
from tripyard.sources.lines import CSV_SUFFIXES
from tripyard.sources.problems import log_problems
from tripyard.workspace import materialize

# Maps (url, request) rows to (url, body) rows. request counts from 1 per URL; body is null unless fully downloaded.
Fetcher = Callable[[Lookup], DataFrame]

_LEDGER_SCHEMA = build_schema(url=TEXT, request=IntegerType(), problem=TEXT, run=TEXT)
_FILES_SCHEMA = build_schema(url=TEXT, body=BinaryType())
_IS_CSV = " OR ".join(f"endswith(url, {literal(suffix)})" for suffix in CSV_SUFFIXES)
_IS_PARQUET = "endswith(url, '.parquet')"


@dataclass(frozen=True)
class Backfill:
    """A ``trips`` table and its ``ledger``, which has one row per request and a null ``problem`` on success."""

    dataset: Dataset
    trips: PartitionedTable
    ledger: PartitionedTable


def open_backfill(lake: Lake, dataset: Dataset, table: str = "fleet_trips") -> Backfill:
    return Backfill(
        dataset,
        lake.partitioned_table(table, "run"),
        lake.partitioned_table(f"{table}_ledger", "run"),
    )


def run_backfill(
    backfill: Backfill, urls_df: DataFrame, fetcher: Fetcher
) -> LoadReport:
    """Fetch each CSV or Parquet ``url`` not yet loaded, retrying once on failure, and append its trips.

    Each file loads atomically, and a failure does not block other files. The report's ``files`` lists
    the files that are still missing, with their latest ``problem``.
    """
    timer = LoadTimer()
    with acquire_lease(
        urls_df.sparkSession, backfill.ledger.folder
    ), logged.limit_arrow_batch_size(urls_df.sparkSession):
        ledger_df = backfill.ledger.open(_LEDGER_SCHEMA)
        run_id = str(ledger_df.selectExpr("coalesce(max(int(run)), 0) + 1").first()[0])
        history_df = ledger_df.groupBy("url").agg(
            *aliased_columns(requests="max(request)", loaded="bool_or(problem IS NULL)")
        )
        candidates_df = (
            urls_df.where(f"{_IS_CSV} OR {_IS_PARQUET}")
            .select("url")
            .distinct()
            .join(history_df, "url", "left")
        )
        pending_df = candidates_df.where("loaded IS NOT TRUE").selectExpr(
            "url", "coalesce(requests, 0) AS request"
        )
        trip_dfs, entry_dfs = [], []
        for _ in range(MAX_ATTEMPTS):
            requests = Lookup.computed(
                pending_df.selectExpr("url", "request + 1 AS request")
            )
            parsed_df, validation_df = _parse_files(fetcher(requests), backfill.dataset)
            problem_expr = (
                "if(answered, problem, 'the server did not answer') AS problem"
            )
            results_df = requests.frame.join(
                validation_df.selectExpr("*", "true AS answered"), "url", "left"
            )
            trip_dfs.append(parsed_df)
            entry_dfs.append(
                materialize(results_df.selectExpr("url", "request", problem_expr))
            )
            pending_df = entry_dfs[-1].where("problem IS NOT NULL")
        written = backfill.trips.replace_partitions(
            union_all(trip_dfs).selectExpr("*", f"'{run_id}' AS run"), clear=[run_id]
        )
        backfill.ledger.replace_partitions(
            union_all(entry_dfs).selectExpr("*", f"'{run_id}' AS run")
        )
    log_problems("still missing %s: %s", pending_df.select("url", "problem"))
    return timer.finish(backfill.trips, written, pending_df)


def describe_backfill(backfill: Backfill) -> DataFrame:
    """Return one row per requested URL with its request count, the run that loaded it and its trip totals."""
    ledger_by_url = backfill.ledger.read().groupBy("url")
    trip_aggs = aliased_columns(
        trips="count(*)",
        first_pickup=f"min({backfill.dataset.pickup})",
        passenger_count="try_sum(passenger_count)",
        tip_amount=sum_money("tip_amount"),
    )
    return (
        ledger_by_url.agg(
            *aliased_columns(
                requests="max(request)",
                loaded_run="max(if(problem IS NULL, int(run), NULL))",
            )
        )
        .join(backfill.trips.read().groupBy("url").agg(*trip_aggs), "url", "left")
        .fillna(0, ["trips"])
    )


def make_http_fetcher(opener: Opener = transfer.open_url) -> Fetcher:
    """Build a fetcher that downloads on the executors and materializes the responses to avoid duplicate requests."""
    arrow_schema = to_arrow_schema(_FILES_SCHEMA)

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            yield pa.record_batch(
                [[url], [transfer.read_complete_body(opener(url))]], schema=arrow_schema
            )

    def fetch(requests: Lookup) -> DataFrame:
        parallelism = requests.frame.sparkSession.sparkContext.defaultParallelism
        return materialize(
            requests.frame.repartition(parallelism, "url").mapInArrow(
                download_batches, _FILES_SCHEMA
            )
        )

    return fetch


def make_replay_fetcher(responses_df: DataFrame) -> Fetcher:
    """Build a fetcher that replays each URL's logged responses in ``attempt`` order, then returns no response."""
    attempts_df = materialize(
        number_rows(responses_df.select("url", "attempt"), "url", "attempt", "earlier")
    )
    attempts_df = attempts_df.selectExpr(
        "url", "attempt", "int(earlier + 1) AS request"
    )
    return lambda requests: logged.select_response_bodies(
        responses_df, join_lookup(attempts_df, requests, ["url", "request"], "semi")
    )


def _parse_files(files_df: DataFrame, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Return the trips parsed from valid files, and the ``problem`` (if any) for every file."""

    def read_csv() -> tuple[DataFrame, DataFrame]:
        lines, unreadable_df = logged.unpack_lines(files_df.where(_IS_CSV))
        scan = scan_csv(lines, dataset.schema)
        trips_df = scan.rows().selectExpr("file_name AS url", *dataset.columns)
        return trips_df, unreadable_df.union(scan.files.select("file_name", "reason"))

    def read_parquet() -> tuple[DataFrame, DataFrame]:
        schema = StructType([*build_schema(url=TEXT), *dataset.schema])
        parquet_df = files_df.where(_IS_PARQUET)
        validation = Lookup.computed(logged.judge_fit(parquet_df, schema))
        valid_df = join_lookup(
            parquet_df,
            validation.narrowed(lambda df: df.where("problem IS NULL")),
            ["url"],
            "semi",
        )
        return nan_to_null(logged.read_parquet_rows(valid_df, schema)), validation.frame

    results = run_concurrently(
        files_df.sparkSession, lambda reader: reader(), [read_csv, read_parquet]
    )
    trip_dfs, validation_dfs = zip(*results, strict=True)
    return union_all(trip_dfs), union_all(validation_dfs)
