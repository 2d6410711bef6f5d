"""Declared schemas and column orders of every table the warehouse reads or writes."""

from pyspark.sql import types as T

# Bronze trips: 19 data columns in file order, then the two partition columns.
BRONZE_DATA_FIELDS = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("ratecodeid", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.IntegerType()),
    ("dolocationid", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
PARTITION_FIELDS = [("year", T.StringType()), ("month", T.StringType())]

BRONZE_DATA_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_DATA_FIELDS])
BRONZE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in BRONZE_DATA_FIELDS + PARTITION_FIELDS]
)
BRONZE_DATA_COLUMNS = [n for n, _ in BRONZE_DATA_FIELDS]
BRONZE_COLUMNS = BRONZE_DATA_COLUMNS + ["year", "month"]

# Staged trips: bronze name -> staging name, in staging column order.
STAGED_SOURCES = [
    ("vendorid", "vendor_id"),
    ("ratecodeid", "rate_code_id"),
    ("pulocationid", "pickup_location_id"),
    ("dolocationid", "dropoff_location_id"),
    ("payment_type", "payment_type_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("passenger_count", "passenger_count"),
    ("year", "partition_year"),
    ("month", "partition_month"),
    ("tpep_pickup_datetime", "pickup_at"),
    ("tpep_dropoff_datetime", "dropoff_at"),
    ("trip_distance", "trip_distance"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("airport_fee", "airport_fee"),
    ("total_amount", "total_amount"),
]
STAGED_COLUMNS = [s for _, s in STAGED_SOURCES]

# The eight fare components, in the order they are added up.
AMOUNT_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]

# Columns hashed into the trip key, in hashing order.
KEY_COLUMNS = [
    "vendor_id",
    "pickup_at",
    "dropoff_at",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
]

# Silver trips (clean_trips) column order.
CLEAN_COLUMNS = [
    "trip_key",
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "passenger_count",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    "pickup_dow",
    "trip_duration_min",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]

# Fact column order: key, foreign keys, context, measures.
FACT_COLUMNS = [
    "trip_key",
    "pickup_date",
    "vendor_id",
    "rate_code_id",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "pickup_at",
    "dropoff_at",
    "pickup_hour",
    "pickup_dow",
    "passenger_count",
    "trip_duration_min",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "total_amount",
]

RULE_NAMES = [
    "valid_duration",
    "valid_distance",
    "valid_fare",
    "valid_total",
    "valid_passengers",
    "valid_locations",
    "in_partition",
]

# Lookup tables: (table name, key column, all columns with types).
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)
VENDOR_SCHEMA = T.StructType(
    [T.StructField("vendor_id", T.IntegerType()), T.StructField("vendor_name", T.StringType())]
)
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("payment_type_name", T.StringType()),
    ]
)
RATE_SCHEMA = T.StructType(
    [T.StructField("rate_code_id", T.IntegerType()), T.StructField("rate_code_name", T.StringType())]
)
LOOKUP_SCHEMAS = {
    "taxi_zones": ZONE_SCHEMA,
    "vendor_codes": VENDOR_SCHEMA,
    "payment_codes": PAYMENT_SCHEMA,
    "rate_codes": RATE_SCHEMA,
}

# Accepted payment type ids (0 to 6), as the payment dimension's test declares them.
ACCEPTED_PAYMENT_TYPES = [0, 1, 2, 3, 4, 5, 6]
