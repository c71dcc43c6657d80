"""Read a year of Parquet inputs that are published monthly."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tripyard.errors import SPARK_ERRORS, SettingsError, SourceError, get_error_message
from tripyard.functions.sql import quote_identifier
from tripyard.functions.wallclock import from_epoch_micros
from tripyard.session import run_concurrently, scoped_settings
from tripyard.sources.downloads import Opener, fetch_all, is_url, create_urls_df
from tripyard.storage import Storage, escape_glob
from tripyard.workspace import scratch_folder

# Per session: the number of active nanoseconds_as_long contexts, and the stack that restores the config after the last.
_NANOSECOND_REF_COUNTS: dict[SparkSession, tuple[int, ExitStack]] = {}
_REF_COUNT_LOCK = threading.Lock()


@contextmanager
def nanoseconds_as_long(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to read nanosecond timestamps as longs until the session's last concurrent context exits."""
    with _REF_COUNT_LOCK:
        ref_count, exit_stack = _NANOSECOND_REF_COUNTS.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                scoped_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"})
            )
        _NANOSECOND_REF_COUNTS[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _REF_COUNT_LOCK:
            ref_count, _ = _NANOSECOND_REF_COUNTS.pop(spark)
            if ref_count > 1:
                _NANOSECOND_REF_COUNTS[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def expand_months(template: str, year: int) -> dict[str, str]:
    """Substitute ``{year}`` and each zero-padded ``{month}`` into ``template``. Results are keyed by ``yyyy-MM``."""
    if "{month}" not in template:
        raise SettingsError(f"the template {template!r} has no {{month}}")
    month_template = template.replace("{year}", str(year))
    return {
        f"{year}-{month:02d}": month_template.replace("{month}", f"{month:02d}")
        for month in range(1, 13)
    }


def read_months(
    spark: SparkSession, sources: Mapping[str, str], opener: Opener | None = None
) -> dict[str, DataFrame]:
    """Return DataFrames keyed by month, each with its stored schema and a leading ``source_month`` column.

    Each source is a file, a folder of part files or a URL. Footers are read eagerly, so a single error
    can list all missing or unreadable months before anything is written. Nanosecond timestamps
    are floored to microseconds; read and use them inside :func:`nanoseconds_as_long`.
    """
    staged_paths = {}
    if urls := list(filter(is_url, sources.values())):
        outcomes = fetch_all(
            create_urls_df(spark, urls), scratch_folder(spark, "downloads"), opener
        )
        staged_paths = {row.url: escape_glob(row.path) for row in outcomes.collect()}
    problems: dict[str, str] = {}

    def read_month(month: str) -> DataFrame | None:
        source = sources[month]
        try:
            df = spark.read.parquet(staged_paths.get(source, source), mergeSchema=True)
        except SPARK_ERRORS as error:
            is_missing = (
                isinstance(error, PySparkException)
                and error.getCondition() == "PATH_NOT_FOUND"
            )
            problems[month] = (
                f"is missing ({source})"
                if is_missing
                else f"is unreadable ({get_error_message(error)})"
            )
            return None
        return (
            _restore_timestamps(df)
            .drop("source_month")
            .select(lit(month).alias("source_month"), "*")
        )

    dfs = run_concurrently(spark, read_month, sources)
    if problems:
        raise SourceError(
            "; ".join(
                f"month {month} {problem}"
                for month, problem in sorted(problems.items())
            )
        )
    return dict(zip(sources, dfs, strict=True))


@contextmanager
def report_unreadable_months(dfs_by_month: Mapping[str, DataFrame]) -> Iterator[None]:
    """Re-raise a Spark read error as a :class:`SourceError` that names the affected month.

    Corrupt data in a file with a valid footer is only detected when the rows are read.
    """
    try:
        yield
    except SPARK_ERRORS as error:
        message = get_error_message(error)
        for month, df in dfs_by_month.items():
            if any(file in message for file in df.inputFiles()):
                raise SourceError(f"month {month} is unreadable ({message})") from error
        raise


def _restore_timestamps(df: DataFrame) -> DataFrame:
    """Convert nanosecond columns read as longs to timestamps. Only the footer distinguishes them from real longs."""
    if "bigint" not in dict(df.dtypes).values():
        return df
    footer_schema = Storage(df.sparkSession).parquet_schema(df.inputFiles()[0])
    nanos_columns = re.findall(
        r"(?m)^  \w+ int64 (.+) \(TIMESTAMP\(NANOS", footer_schema
    )
    micros_exprs = {
        name: f"{quote_identifier(name)} DIV 1000 - int({quote_identifier(name)} % 1000 < 0)"
        for name in nanos_columns
    }
    return df.withColumns(
        {name: expr(from_epoch_micros(micros)) for name, micros in micros_exprs.items()}
    )
