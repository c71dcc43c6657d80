"""Log warnings for files that a job could not process."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

MAX_LOGGED_PROBLEMS = 100


def log_problems(message: str, problems: DataFrame) -> None:
    """Log ``message`` formatted with each row's values, up to ``MAX_LOGGED_PROBLEMS``, then a count of the rest.

    Jobs return the full list as a table.
    """
    first_rows = problems.orderBy(problems.columns[0]).take(MAX_LOGGED_PROBLEMS + 1)
    for problem in first_rows[:MAX_LOGGED_PROBLEMS]:
        log.warning(message, *problem)
    if len(first_rows) > MAX_LOGGED_PROBLEMS:
        log.warning(
            "and %d more, which the job's report lists",
            problems.count() - MAX_LOGGED_PROBLEMS,
        )
