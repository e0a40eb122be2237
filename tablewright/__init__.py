"""Load CSV files into validated, audited and normalised tables with Spark."""

from tablewright.errors import (
    ConcurrentWriteError,
    ConstraintError,
    CsvFormatError,
    TableExistsError,
    TableNotFoundError,
    TablewrightError,
)
from tablewright.schema import Field, ForeignKey, TableSpec
from tablewright.sources.warehouse import Warehouse

__all__ = [
    "ConcurrentWriteError",
    "ConstraintError",
    "CsvFormatError",
    "Field",
    "ForeignKey",
    "TableExistsError",
    "TableNotFoundError",
    "TableSpec",
    "TablewrightError",
    "Warehouse",
]
