"""Download source files on the executors into a shared staging folder.

Both :func:`fetch` and :func:`replay` return one row per URL: the number of ``attempts``, the ``outcome``
(``ok``, ``no_response``, ``http_error`` or ``truncated``) and, on success, the file's ``n_bytes``,
``sha256`` and staged ``path``. A failed download leaves no file behind.
"""

import io
import time
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from tripyard.datasets import BIGINT, TEXT, build_schema
from tripyard.errors import SourceError
from tripyard.functions.sql import aliased_columns
from tripyard.operators.numbering import limit_per_group
from tripyard.operators.partitioning import repartition_if_small
from tripyard.sources.problems import log_problems
from tripyard.sources.transfer import Response, download, open_url
from tripyard.storage import Storage
from tripyard.workspace import materialize_with_metrics

MAX_ATTEMPTS = 2
RETRY_DELAY_SECONDS = 1

# Maximum number of failed URLs listed in an error message.
_MAX_REPORTED_FAILURES = 12

Opener = Callable[[str], Response]

_OUTCOMES_SCHEMA = build_schema(
    url=TEXT,
    attempts=IntegerType(),
    outcome=TEXT,
    n_bytes=BIGINT,
    sha256=TEXT,
    path=TEXT,
)


def is_url(source: str) -> bool:
    """Return whether ``source`` is an HTTP(S) URL, which must be downloaded before Spark can read it."""
    return source.lower().startswith(("http://", "https://"))


def fetch(
    urls: DataFrame,
    staging_dir: str,
    opener: Opener | None = None,
    attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Download every distinct ``url``. Pass an ``opener`` to customize the request, for example to sign it."""
    send_request = opener or open_url
    num_partitions = urls.sparkSession.sparkContext.defaultParallelism
    distinct_urls = urls.select("url").repartition(num_partitions, "url").distinct()

    def iter_live_responses(row: dict) -> Iterator[Response]:
        for retry_count in range(attempts):
            time.sleep(retry_count * RETRY_DELAY_SECONDS)
            yield send_request(row["url"])

    return _download_all(distinct_urls, staging_dir, iter_live_responses)


def replay(
    responses: DataFrame, staging_dir: str, attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Replay downloads from a response log, using each URL's recorded responses in ``attempt`` order."""
    responses_by_url = (
        limit_per_group(
            repartition_if_small(responses, "url"), "url", "attempt", attempts
        )
        .groupBy("url")
        .agg(
            *aliased_columns(
                answers="sort_array(collect_list(struct(attempt, http_status, content_length, body)))"
            )
        )
    )

    def iter_logged_responses(row: dict) -> Iterator[Response]:
        for response in row["answers"]:
            body = None if response["body"] is None else io.BytesIO(response["body"])
            yield Response(response["http_status"], response["content_length"], body)

    return _download_all(responses_by_url, staging_dir, iter_logged_responses)


def fetch_all(
    urls: DataFrame, staging_dir: str, opener: Opener | None = None
) -> DataFrame:
    """Like :func:`fetch`, but raise :class:`SourceError` if any download fails."""
    outcomes = fetch(urls, staging_dir, opener)
    if (
        failures := outcomes.where("outcome <> 'ok'")
        .orderBy("url")
        .take(_MAX_REPORTED_FAILURES)
    ):
        raise SourceError(
            f"could not fetch {', '.join(f'{row.url} ({row.outcome})' for row in failures)}"
        )
    return outcomes


def create_urls_df(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"url": urls}))


def _download_all(
    requests: DataFrame,
    staging_dir: str,
    get_responses: Callable[[dict], Iterable[Response]],
) -> DataFrame:
    """Run the downloads eagerly and materialize their outcomes, so later actions do not download again."""
    staging_uri = Storage(requests.sparkSession).qualify(staging_dir)
    arrow_schema = to_arrow_schema(_OUTCOMES_SCHEMA)

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            results = [
                download(row["url"], get_responses(row), staging_uri) for row in rows
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    outcomes, metrics = materialize_with_metrics(
        requests.mapInArrow(download_batches, _OUTCOMES_SCHEMA),
        failures="count_if(outcome <> 'ok')",
    )
    if metrics["failures"]:
        failures = outcomes.where("outcome <> 'ok'").select(
            "url", "outcome", "attempts"
        )
        log_problems("could not fetch %s: %s on attempt %d", failures)
    return outcomes
