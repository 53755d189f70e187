"""Logging for data quality problems found by a job."""

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_EXAMPLES = 10

logger = logging.getLogger("demandlens")


def log_problems(
    problems: DataFrame, message: str, level: int = logging.WARNING
) -> None:
    """Log `message` with example rows if `problems` is not empty. See the DataFrame itself for the full list."""
    rows = problems.take(MAX_LOGGED_EXAMPLES + 1)
    if rows:
        lines = [
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in rows[:MAX_LOGGED_EXAMPLES]
        ]
        logger.log(
            level,
            "%s:\n  %s",
            message,
            "\n  ".join(lines + ["..."] * (len(rows) > MAX_LOGGED_EXAMPLES)),
        )
