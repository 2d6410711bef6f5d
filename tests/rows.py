"""Small hand-made bronze rows for unit tests."""

import datetime as dt

from tripmart.schemas import BRONZE_SCHEMA

BASE = {
    "vendorid": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 15, 10, 20, 0),
    "passenger_count": 1,
    "trip_distance": 3.0,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 132,
    "dolocationid": 138,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 16.5,
    "congestion_surcharge": 2.5,
    "airport_fee": 0.0,
    "year": "2024",
    "month": "01",
}


def row(**changes):
    r = dict(BASE)
    r.update(changes)
    return tuple(r[f.name] for f in BRONZE_SCHEMA.fields)


def bronze(spark, *rows):
    return spark.createDataFrame(list(rows), BRONZE_SCHEMA)
