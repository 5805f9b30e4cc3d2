"""Jobs over device location fixes: the device-city extract and its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions.columns import drop_last_char, non_blank
from casewatch.operators.cleaning import clean_distinct_pairs
from casewatch.operators.stays import city_stays
from casewatch.operators.trends import next_day
from casewatch.plans.context import JobContext
from casewatch.sources.sinks import empty_text_partitions, export_text
from casewatch.sources.tables import DEVICE_FIXES, DEVICE_LOCATIONS, scan_day_product

DAY = "20261010"
PRODUCT = "lbs"


def _fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    return JobContext(spark, source_dir).table(DEVICE_LOCATIONS)


def device_cities(fixes: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Cleaned distinct (event_day, cuid, city) of one product, every day."""
    rows = fixes.where(F.col("event_product") == F.lit(product))
    return clean_distinct_pairs(rows, "cuid", "location_city", "city", keys=["event_day"])


def device_city_extract(spark: SparkSession, source_dir: str, day: str = DAY, product: str = PRODUCT,
                        out_path: str | None = None) -> DataFrame:
    """Distinct (device, city) pairs of one day and product, exported as text.

    Only the (day, product) slice is read. The rows are written as
    tab-separated text without a header under ``out_path`` (by default a
    folder in the output store), in ``event_product=<product>/event_day=<day>``,
    replacing the earlier output of that day and product.
    """
    ctx = JobContext(spark, source_dir)
    pairs = clean_distinct_pairs(scan_day_product(ctx.table(DEVICE_LOCATIONS), day, product),
                                 "cuid", "location_city", "city")
    tagged = pairs.select(F.lit(product).alias("event_product"), F.lit(day).alias("event_day"), "cuid", "city")
    path = out_path or ctx.store.location("device_city_extract")
    export_text(tagged, path, ["event_product", "event_day"])
    empty_text_partitions(tagged, path, ["event_product", "event_day"], spark.createDataFrame([(product, day)], "event_product string, event_day string"))
    return pairs


def device_city_extract_all_days(spark: SparkSession, source_dir: str, product: str = PRODUCT,
                                 out_path: str | None = None) -> DataFrame:
    """The device-city extract for every day of one product, one text folder per day.

    One plan for all days; the writer splits the output by ``event_day``. Days
    of the source that have no such rows any more are emptied.
    """
    ctx = JobContext(spark, source_dir)
    pairs = device_cities(ctx.table(DEVICE_LOCATIONS), product)
    path = out_path or ctx.store.location(f"device_city_extract_all_days/{product}")
    export_text(pairs, path, ["event_day"])
    empty_text_partitions(pairs, path, ["event_day"], ctx.table(DEVICE_LOCATIONS))
    return pairs.select("event_day", "cuid", "city")


def city_device_distribution(spark: SparkSession, source_dir: str, product: str = PRODUCT) -> DataFrame:
    """Distinct located devices per (day, city)."""
    pairs = device_cities(_fixes(spark, source_dir), product)
    return pairs.groupBy("event_day", "city").agg(F.count(F.lit(1)).alias("devices"))


def device_multi_city(spark: SparkSession, source_dir: str, product: str = PRODUCT) -> DataFrame:
    """Devices located in two or more cities on the same day."""
    pairs = device_cities(_fixes(spark, source_dir), product)
    return (pairs.groupBy("event_day", "cuid")
            .agg(F.count(F.lit(1)).alias("city_count"), F.array_sort(F.collect_list("city")).alias("cities"))
            .where(F.col("city_count") >= 2))


def device_location_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily data-quality counts of device fixes per product."""
    fixes = _fixes(spark, source_dir)
    city, cuid = F.col("location_city"), F.col("cuid")
    cut = drop_last_char(city)
    return fixes.groupBy("event_day", "event_product").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(cuid.isNull(), 1)).alias("null_cuid"),
        F.count(F.when(cuid == "", 1)).alias("empty_cuid"),
        F.count(F.when(city.isNull(), 1)).alias("null_city"),
        F.count(F.when(city.isNotNull() & (cut == ""), 1)).alias("blank_city"),
        F.count(F.when(non_blank(cuid) & non_blank(cut), 1)).alias("kept"),
    )


def device_city_moves(spark: SparkSession, source_dir: str, product: str = PRODUCT) -> DataFrame:
    """Devices seen today in a city they were not in yesterday, among devices
    located on both days, with yesterday's cities."""
    pairs = device_cities(_fixes(spark, source_dir), product)
    moved_forward = pairs.select(next_day("event_day").alias("event_day"), "cuid", "city")
    yesterday = (moved_forward.groupBy("event_day", "cuid")
                 .agg(F.array_sort(F.collect_list("city")).alias("from_cities")))
    fresh = pairs.join(moved_forward, ["event_day", "cuid", "city"], "left_anti")
    return fresh.join(yesterday, ["event_day", "cuid"], "inner").select("event_day", "cuid", "city", "from_cities")


def device_city_stays(spark: SparkSession, source_dir: str, product: str = PRODUCT) -> DataFrame:
    """Each device's stays in cities in order of time, moves within a day included, with the one it is in now.

    Where a device has several cities at the same second, the greatest counts.
    """
    fixes = JobContext(spark, source_dir).table(DEVICE_FIXES).where((F.col("event_product") == product) & F.col("fix_time").isNotNull())
    fixes = fixes.select("cuid", F.col("fix_time").alias("time"), drop_last_char("location_city").alias("city")).where(non_blank("cuid") & non_blank("city"))
    return city_stays(fixes.groupBy("cuid", "time").agg(F.max("city").alias("city")))
