"""Exceptions that abort a job."""


class StarloomError(Exception):
    """Base class for all errors that the library raises explicitly."""


class SchemaMismatch(StarloomError):
    """A declared column is missing from a table or has the wrong data type."""


class EmptyExtract(StarloomError):
    """An extract returned no rows, which indicates a problem in the source system."""

    # Error code that operators and schedulers use to identify this failure.
    code = 50001

    def __init__(self, table: str) -> None:
        super().__init__(f"error {self.code}: the source gave no rows for {table}")


class StaleRunDate(StarloomError):
    """The requested run date is earlier than the dimension's last run date."""


class IntegrityError(StarloomError):
    """Newly written rows violate a declared constraint and were not published."""


class ConcurrentLoad(StarloomError):
    """A concurrent load published first, and this load would have overwritten its changes."""


class LoadStopped(StarloomError):
    """A load was stopped on request; rerun it to complete the load."""
