"""Column expressions: validity rules, the trip key, calendar parts and money sums.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; nothing runs Python per row.
"""

from tripmart.functions.money import money_sum
from tripmart.functions.rules import (
    in_partition,
    rule_columns,
    valid_distance,
    valid_duration,
    valid_fare,
    valid_locations,
    valid_passengers,
    valid_total,
)
from tripmart.functions.keys import surrogate_key, trip_key
from tripmart.functions.timeparts import elapsed_minutes, elapsed_seconds, iso_weekday

__all__ = [
    "elapsed_minutes",
    "elapsed_seconds",
    "in_partition",
    "iso_weekday",
    "money_sum",
    "rule_columns",
    "surrogate_key",
    "trip_key",
    "valid_distance",
    "valid_duration",
    "valid_fare",
    "valid_locations",
    "valid_passengers",
    "valid_total",
]
