"""Time arithmetic on zoneless timestamps.

``timestampdiff`` consults the session time zone even for TIMESTAMP_NTZ values,
so a trip across a daylight-saving change would lose or gain an hour. Subtracting
two zoneless timestamps gives a day-time interval computed without any zone;
casting that interval to a single unit and then to bigint truncates toward zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zoneless(time) -> Column:
    """A literal for a naive ``datetime``. ``F.lit`` would read it in the process's time zone."""
    text = None if time is None else time.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (_col(end) - _col(start)).cast("interval second").cast("bigint")


def elapsed_minutes(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated: 80 seconds is 1 minute."""
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def iso_weekday(ts) -> Column:
    """ISO day of week, Monday 1 to Sunday 7 (``dayofweek`` would give Sunday 1)."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("int")


def minute_start(ts) -> Column:
    """The first instant of the timestamp's minute (``date_trunc`` would consult the time zone)."""
    zero = F.lit(0)
    return _col(ts) - F.make_dt_interval(zero, zero, zero, F.extract(F.lit("SECOND"), _col(ts)))


def hour_start(ts) -> Column:
    """The first instant of the timestamp's clock hour, without a time zone."""
    zero = F.lit(0)
    return minute_start(ts) - F.make_dt_interval(zero, zero, F.minute(_col(ts)))
