"""Strict parsing of timestamp text submitted by clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date and time: date, 'T' or one space, hours and minutes, optional
# seconds and fraction, optional 'Z' or a +hh:mm / -hh:mm offset.  Nothing else,
# not even surrounding spaces, is accepted.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Wall-clock time of ISO 8601 text with any offset dropped; NULL if invalid.

    The text must match ``ISO_TIMESTAMP_PATTERN``; the date and time part is
    then cast with ``try_cast`` so an impossible date such as 2024-02-30 gives
    NULL rather than an error.
    """
    t = F.col(text) if isinstance(text, str) else text
    date_part = F.regexp_extract(t, ISO_TIMESTAMP_PATTERN, 1)
    hm = F.regexp_extract(t, ISO_TIMESTAMP_PATTERN, 2)
    sec = F.regexp_extract(t, ISO_TIMESTAMP_PATTERN, 3)
    wall = F.concat(date_part, F.lit(" "), hm,
                    F.when(sec == "", F.lit(":00")).otherwise(sec))
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), wall.try_cast("timestamp_ntz"))
