"""The landing area where outlets upload feed files: expected uploads and what is missing.

The check never waits: it compares what should be there with a listing of
what is there at the time it runs (the storage's object inventory).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastmart.functions.keys import day_text

# Daily feeds each trading outlet uploads, as they are named in the landing paths.
DAILY_FEEDS = ["sales_reciept", "pastry_inventory"]
MONTHLY_FEED = "sales_target"

# A landing key: landing/<feed>/<day or month>/outlet-<digits>.csv
LANDING_KEY_PATTERN = (
    r"^landing/(sales_reciept|pastry_inventory|sales_target)/([^/]+)/outlet-[0-9]+\.csv\z"
)
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"


def expected_uploads(receipt_lines: DataFrame, feeds: Sequence[str] = DAILY_FEEDS) -> DataFrame:
    """One expected key per feed and trading (outlet, day) of the receipts."""
    trading = (
        receipt_lines.where(F.col("salesoutletno").isNotNull() & F.col("transactiondate").isNotNull())
        .select("salesoutletno", F.col("transactiondate").alias("day"))
        .distinct()
    )
    per_feed = trading.select("*", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    return per_feed.select(
        F.concat(
            F.lit("landing/"), F.col("feed"), F.lit("/"), day_text(F.col("day")),
            F.lit("/outlet-"), F.col("salesoutletno"), F.lit(".csv"),
        ).alias("key"),
        "feed",
        "day",
        "salesoutletno",
    )


def missing_uploads(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Expected keys with no listing entry of exactly that key (case kept, any size)."""
    present = landed.select(F.col("key").alias("__present")).where(F.col("__present").isNotNull())
    return expected.join(present, expected["key"] == present["__present"], "left_anti")


def landed_upload_events(landed: DataFrame) -> DataFrame:
    """Listing entries that are well-formed feed uploads, with feed and period parsed from the key."""
    feed = F.regexp_extract(F.col("key"), LANDING_KEY_PATTERN, 1)
    period = F.regexp_extract(F.col("key"), LANDING_KEY_PATTERN, 2)
    valid_period = F.when(feed == MONTHLY_FEED, period.rlike(MONTH_PATTERN)).otherwise(period.rlike(DAY_PATTERN))
    return (
        landed.where(F.col("key").rlike(LANDING_KEY_PATTERN))
        .withColumn("feed", feed)
        .withColumn("period", period)
        .where(valid_period)
    )


def upload_summary(events: DataFrame) -> DataFrame:
    """Files, empty files and first and last arrival per feed and period."""
    return events.groupBy("feed", "period").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.min("last_modified").alias("first_arrival"),
        F.max("last_modified").alias("last_arrival"),
    )
