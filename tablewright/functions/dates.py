"""Date truncation for timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` converts through the session time zone, which shifts timestamps that fall in a
daylight saving gap. These functions avoid that shift.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import named


def month_start(time: Column | str) -> Column:
    return F.trunc(named(time).cast("date"), "month")


def hour_start(time: Column | str) -> Column:
    time = named(time)
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def write_timestamp(timestamp: datetime | None = None) -> Column:
    """Return one timestamp for all rows of a write, fixed on the driver so task retries agree."""
    return F.lit((timestamp or datetime.now()).isoformat()).cast("timestamp_ntz")
