"""Configured and automatic item mapping, coercion, status filter, dates and the calendar."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ledgerloom.functions.dates import normalize_dates, period_calendar

SCHEMA = StructType([StructField("order_id", StringType()), StructField("customer_name", StringType()),
                     StructField("order_total", DoubleType()), StructField("items_count", LongType()),
                     StructField("is_gift", BooleanType()), StructField("order_created_at", TimestampNTZType()),
                     StructField("source", StringType())])

# Made-up API items for the test.
ITEMS = [
    {"id": 7, "customer": {"name": "A"}, "total": "12.50", "itemsCount": "3.9", "isGift": "false",
     "createdAt": "2024-02-03T10:00:00Z", "statusName": "paid"},
    {"id": "x8", "customer": None, "total": 4, "itemsCount": 2, "isGift": True, "order_date": "05/02/2024 07:15 م",
     "statusName": "cancelled"},
]


def _items(spark):
    df = spark.createDataFrame([(json.dumps(i),) for i in ITEMS], "body string")
    return df.select(F.parse_json("body").alias("item"))


def test_normalize_dates(spark):
    cases = [("2025-03-05", dt.date(2025, 3, 5)), ("05/03/2025", dt.date(2025, 3, 5)),
             ("05-03-2025", dt.date(2025, 3, 5)), ("2025-03-05T23:10:00+03:00", dt.date(2025, 3, 5)),
             ("March 5", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(normalize_dates(F.col("raw"))).collect()]
    assert got == [d for _, d in cases]


def test_period_calendar(spark):
    cal = period_calendar(spark, 2024, dt.date(2026, 6, 1)).orderBy("period").collect()
    assert len(cal) == 5 * 13
    assert (cal[0]["period"], cal[0]["label"]) == ("202400", "2024-00 (Yearly)")
    assert (cal[1]["period"], cal[1]["label"]) == ("202401", "2024-01 (Jan)")
    assert cal[-1]["period"] == "202812"
