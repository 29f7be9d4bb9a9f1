"""Exceptions that fail a job with an actionable error message."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class LintelError(Exception):
    """Base class for exceptions raised explicitly by this library."""


class MissingInputError(LintelError):
    """A required table, model or fitted state does not exist."""


class UnreadableInputError(LintelError):
    """An input exists but cannot be read as a table."""


class MissingColumnError(LintelError):
    """A table is missing a required column."""


class NoTrainingRowsError(LintelError):
    """The training set is empty."""


class FeatureOverflowError(LintelError):
    """A training row contains a value large enough to cause numeric overflow during fitting."""


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise `MissingColumnError` listing any `columns` that are missing from `df`."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnError(
            f"{context} needs the missing column(s): {', '.join(missing)}"
        )
