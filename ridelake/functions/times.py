"""Safe parsing of the export's own time format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.text import _col, clean_text

# year-month-day hour:minute:second, each field padded or not
EXPORT_TIME_FORMAT = "yyyy-M-d H:m:s"
_EXPORT_TIME = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"


def parse_export_time(c: Column | str) -> Column:
    """Parse ``2026-01-05 07:08:09`` or ``2026-1-5 7:8:9`` as UTC wall-clock.

    Anything else (``T`` forms, fractions, ``dd/MM/yyyy HH:mm``, invalid
    calendar times, '' and NULL) gives NULL instead of failing the job.
    The session time zone must be UTC for the wall-clock reading.
    """
    return F.when(_col(c).rlike(_EXPORT_TIME), F.try_to_timestamp(_col(c), F.lit(EXPORT_TIME_FORMAT)))


def parse_raw_time(c: Column | str) -> Column:
    """Clean raw export text first (trim, drop ``.0``, null markers), then parse."""
    return parse_export_time(clean_text(c))
