"""Exceptions raised by jobs, and related helpers."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions that Spark raises when a read or write fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class TripyardError(Exception):
    """Base class for all tripyard exceptions."""


class SettingsError(TripyardError, ValueError):
    """A job was started with a missing or invalid setting. Nothing has been written."""


class SourceError(TripyardError):
    """An input is missing, unreadable or rejected."""


class SchemaMismatchError(SourceError):
    """An input's schema does not match its dataset or target table."""


class AmbiguousNameError(TripyardError):
    """A name that should be unique matches multiple lookup rows."""


class RunInProgressError(TripyardError):
    """Another run holds the lease on the dataset."""


class IncompleteWriteError(TripyardError):
    """The rows in a sink do not match the rows written to it."""


def require_settings(**settings: object) -> None:
    """Raise a single ``SettingsError`` listing all empty settings, if there are any."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")


def get_error_message(error: Exception) -> str:
    """Return the first line of the error message, omitting the stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
