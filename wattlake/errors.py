"""Exceptions raised by jobs, and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class ArgumentError(ValueError):
    """A date, zone, format or parameter is invalid."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"input has no column {', '.join(self.missing)}")


class RejectedBatchError(ValueError):
    """A batch violates the price table's key constraints, so none of its rows were written."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the write can be retried."""


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise MissingColumnsError if any required column is missing (case-insensitive)."""
    existing_columns = {column.lower() for column in df.columns}
    if missing := [
        name for name in required_columns if name.lower() not in existing_columns
    ]:
        raise MissingColumnsError(missing)
