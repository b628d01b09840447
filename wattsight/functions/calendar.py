"""Calendar and temperature features of a reading's wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first (index 0), as the reports print them.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Outdoor temperature bands, closed on the right: (lower, upper, label).
TEMPERATURE_BANDS = [
    (-10.0, 0.0, "<0°C"),
    (0.0, 10.0, "0-10°C"),
    (10.0, 20.0, "10-20°C"),
    (20.0, 30.0, "20-30°C"),
    (30.0, 45.0, "30°C+"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_col(ts))


def day_index(ts: Column | str) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def day_name(ts: Column | str) -> Column:
    """Full English day name of a timestamp, locale independent."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(_col(ts).isNotNull(), F.element_at(names, day_index(ts) + 1))


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return day_index(ts) >= 5


def month_abbreviation(month_num: Column) -> Column:
    """English three-letter month name of a month number 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    return F.when(month_num.isNotNull(), F.element_at(names, month_num))


def temperature_band_order(temp: Column | str) -> Column:
    """Band number 1-5 of a temperature, NULL outside (-10, 45]."""
    t = _col(temp)
    expr = None
    for order, (low, high, _label) in enumerate(TEMPERATURE_BANDS, start=1):
        cond = (t > F.lit(low)) & (t <= F.lit(high))
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr


def temperature_band_label(order: Column) -> Column:
    """Label of a band number from ``temperature_band_order``."""
    labels = F.array(*[F.lit(label) for _low, _high, label in TEMPERATURE_BANDS])
    return F.when(order.isNotNull(), F.element_at(labels, order))


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss', with '.ffffff' when it has a fraction."""
    t = _col(ts)
    # The cast keeps the wall-clock time as it is, whatever the session's zone.
    text = t.cast("string")
    return F.when(F.instr(text, ".") > 0, F.rpad(text, 26, "0")).otherwise(text)
