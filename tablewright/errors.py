"""Exceptions raised by the library. All of them leave published tables unchanged."""


class TablewrightError(Exception):
    """Base class for all tablewright errors."""


class TableExistsError(TablewrightError):
    """The table already exists and the caller did not ask to keep or replace it."""


class TableNotFoundError(TablewrightError):
    """The requested name does not exist in the warehouse."""


class ConcurrentWriteError(TablewrightError):
    """Another writer committed first; retry the job against the latest snapshot."""


class CsvFormatError(TablewrightError):
    """The input is not valid CSV, or the rows cannot be written as CSV."""


class ConstraintError(TablewrightError):
    """The write would violate a type, width, not-null, primary key or foreign key constraint.

    ``faults`` is the number of offending rows, keys or files, if they were counted.
    """

    def __init__(self, message: str, faults: int | None = None) -> None:
        super().__init__(message)
        self.faults = faults
