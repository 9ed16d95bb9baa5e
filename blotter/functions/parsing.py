"""Parsing raw report text into typed values; bad text gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report dates are written as month/day/4-digit year and a 12-hour clock.
REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# Character positions (1-based) of the parts in that form:
# MM/dd/yyyy hh:mm:ss AM -> month 1, day 4, year 7, hour 12, minute 15, second 18, AM/PM 21.
REPORT_TIME_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4} \d{2}:[0-5]\d:[0-5]\d [AP]M\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_time(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` text into a ``timestamp_ntz``.

    12 AM is hour 0 and 12 PM hour 12. Text in any other form, impossible
    dates such as 00/00/0000 or 02/30/2015, hours outside 01-12,
    second 60, year 0000 and null give null. The value is built from its written parts, so the session time
    zone plays no part and every written wall-clock time exists.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    hour12 = part(12, 2)
    hour = F.when(hour12.between(1, 12), hour12 % 12 + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0))
    built = F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), part(18, 2).cast("decimal(16,6)"))
    return F.when(c.rlike(REPORT_TIME_PATTERN), built)


def read_int(c: Column | str, signed: bool = False) -> Column:
    """Read text that is a whole number as an int (``"07"`` gives 7); else null."""
    c = _col(c)
    pattern = r"^-?\d+\z" if signed else r"^\d+\z"
    return F.when(c.rlike(pattern), c.try_cast("int"))


def read_zip5(c: Column | str) -> Column:
    """A ZIP code written as exactly five digits, as an int; ZIP+4 and other text give null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{5}\z"), c.cast("int"))


def parse_money(c: Column | str) -> Column:
    """Money text such as ``$41,250`` as a bigint: every ``$`` and ``,`` removed,
    the rest read as a whole number; ``n/a``, junk and null give null."""
    digits = F.translate(_col(c), "$,", "")
    return F.when(digits.rlike(r"^-?\d+\z"), digits.try_cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
