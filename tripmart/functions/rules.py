"""The seven validity rules a staged trip must pass to enter the silver layer.

Each rule is a boolean column that is false whenever the rule is not true: a
NULL operand gives false, never NULL. NaN fails every comparison, which Spark
would otherwise let through because it orders NaN above every number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.timeparts import elapsed_seconds

# Rule limits, as the cleaning model states them.
MAX_DURATION_SECONDS = 21600
MAX_DISTANCE_MILES = 100
MIN_PASSENGERS, MAX_PASSENGERS = 1, 8
MIN_ZONE_ID, MAX_ZONE_ID = 1, 265


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _number(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def duration_condition(start="pickup_at", end="dropoff_at", max_seconds=MAX_DURATION_SECONDS) -> Column:
    return (F.col(start) < F.col(end)) & (elapsed_seconds(start, end) <= max_seconds)


def distance_condition(c="trip_distance", max_miles=MAX_DISTANCE_MILES) -> Column:
    return _number(c) & (F.col(c) > 0) & (F.col(c) <= max_miles)


def amount_condition(c: str) -> Column:
    return _number(c) & (F.col(c) >= 0)


def passengers_condition(c="passenger_count", low=MIN_PASSENGERS, high=MAX_PASSENGERS) -> Column:
    return F.col(c).isNull() | F.col(c).between(low, high)


def locations_condition(
    pickup="pickup_location_id", dropoff="dropoff_location_id", low=MIN_ZONE_ID, high=MAX_ZONE_ID
) -> Column:
    return F.col(pickup).between(low, high) & F.col(dropoff).between(low, high)


def partition_condition(ts="pickup_at", year="partition_year", month="partition_month") -> Column:
    return (F.year(F.col(ts)) == F.col(year)) & (F.month(F.col(ts)) == F.col(month))


def valid_duration(start="pickup_at", end="dropoff_at", max_seconds=MAX_DURATION_SECONDS) -> Column:
    """Pickup strictly before dropoff and at most ``max_seconds`` whole seconds apart."""
    return _true(duration_condition(start, end, max_seconds))


def valid_distance(c="trip_distance", max_miles=MAX_DISTANCE_MILES) -> Column:
    """``0 < distance <= max_miles``."""
    return _true(distance_condition(c, max_miles))


def valid_fare(c="fare_amount") -> Column:
    """Fare is a number and not negative."""
    return _true(amount_condition(c))


def valid_total(c="total_amount") -> Column:
    """Total is a number and not negative."""
    return _true(amount_condition(c))


def valid_passengers(c="passenger_count", low=MIN_PASSENGERS, high=MAX_PASSENGERS) -> Column:
    """Passenger count unknown (NULL) or within ``low..high``; the only rule accepting NULL."""
    return _true(passengers_condition(c, low, high))


def valid_locations(
    pickup="pickup_location_id", dropoff="dropoff_location_id", low=MIN_ZONE_ID, high=MAX_ZONE_ID
) -> Column:
    """Both zone ids within ``low..high``."""
    return _true(locations_condition(pickup, dropoff, low, high))


def in_partition(ts="pickup_at", year="partition_year", month="partition_month") -> Column:
    """The pickup's calendar year and month equal those of the file that delivered the row."""
    return _true(partition_condition(ts, year, month))


def rule_columns() -> dict:
    """All seven rules by name, in their reporting order, each true or false (never NULL)."""
    return {
        "valid_duration": valid_duration(),
        "valid_distance": valid_distance(),
        "valid_fare": valid_fare(),
        "valid_total": valid_total(),
        "valid_passengers": valid_passengers(),
        "valid_locations": valid_locations(),
        "in_partition": in_partition(),
    }


def all_rules_filter() -> Column:
    """A row filter keeping rows that pass every rule.

    In a filter a NULL condition drops the row just as false does, so the bare
    conditions are used: Catalyst can then push the simple comparisons
    (distance, amounts, zone ids, NULL checks) into the Parquet scan.
    """
    return (
        duration_condition()
        & distance_condition()
        & amount_condition("fare_amount")
        & amount_condition("total_amount")
        & passengers_condition()
        & locations_condition()
        & partition_condition()
    )
