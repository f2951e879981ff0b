"""Reporting jobs that join multiple sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmill.functions.temporal import datenum_to_timestamp, parse_packed_timestamp
from feedmill.jobs import buckets, payloads, plant
from feedmill.operators.as_of import join_as_of
from feedmill.operators.ticks import TICK_KEYS
from feedmill.operators.topics import topic_matches
from feedmill.plans.skew import get_latest_per_key
from feedmill.plans.storage import cached, materialize, new_scratch_path
from feedmill.session import allow_duplicate_json_keys
from feedmill.sinks.partitioned import Table
from feedmill.sources.cells import load_rows
from feedmill.sources.message_log import MESSAGE_ID_COLUMNS
from feedmill.sources.tables import read_table

_DEVICE_DAY_KEYS = ["hardware_id", "report_day"]


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its symbol's latest same-day two-sided quote and add its distance from the mid price."""
    quotes = read_table(spark, data_dir, "quote_snapshots").join(
        read_table(spark, data_dir, "securities"), "sym_id"
    )
    quotes = quotes.select(
        "symbol",
        "snap_id",
        datenum_to_timestamp(F.col("datenum")).alias("quoted_at"),
        F.get("bid_prices", 0).alias("bid"),
        F.get("ask_prices", 0).alias("ask"),
    )
    quotes = quotes.filter("bid > 0 and ask > 0").withColumn(
        "day", F.col("quoted_at").cast("date")
    )

    trades = read_table(spark, data_dir, "tick_trades").select(
        *TICK_KEYS, "symbol", "price", "packed_time"
    )
    event_time = parse_packed_timestamp(F.col("trade_date"), F.col("packed_time"))
    trades = trades.withColumns(
        {"event_time": event_time, "day": event_time.cast("date")}
    ).drop("packed_time")
    matched = join_as_of(
        trades,
        quotes,
        ["day", "symbol"],
        "event_time",
        "quoted_at",
        "snap_id",
        identity=TICK_KEYS,
    )
    mid_price = (F.col("bid").cast("double") + F.col("ask")) / 2
    return matched.drop("day").withColumn("mid_distance", F.col("price") - mid_price)


def device_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensor statistics, asset details and cumulative repairs for each device and day that has readings."""
    allow_duplicate_json_keys(spark)
    output_dir = new_scratch_path(spark, "device-report")
    readings = _aggregate_daily_readings(
        read_table(spark, data_dir, "broker_messages"),
        Table(spark, f"{output_dir}/failed"),
    )

    repairs = buckets.document_load(spark, data_dir).dropna(
        subset=["doc_id", "device_id", "opened"]
    )
    repairs = get_latest_per_key(repairs, ["doc_id"], ["object_key", "line_no"]).select(
        F.col("device_id").alias("hardware_id"),
        F.col("opened").cast("date").alias("report_day"),
        "doc_id",
        "cost",
    )
    # Aggregate by day first, so the running-total window sees one row per day even for high-volume devices.
    daily = readings.unionByName(repairs, allowMissingColumns=True).groupBy(
        *_DEVICE_DAY_KEYS
    )
    cumulative_window = Window.partitionBy("hardware_id").orderBy("report_day")
    daily = daily.agg(
        F.sum("readings").alias("reading_count"),
        F.try_divide(F.sum("temperature_sum"), F.sum("temperatures")).alias(
            "mean_temperature"
        ),
        F.min("voltage").alias("min_voltage"),
        F.sum(F.count("doc_id")).over(cumulative_window).alias("repair_count"),
        F.coalesce(F.sum(F.sum("cost")).over(cumulative_window), F.lit(0.0)).alias(
            "repair_cost"
        ),
    ).filter(F.col("reading_count").isNotNull())

    assets = load_rows(
        read_table(spark, data_dir, "store_cells"), "assets", plant.ASSET_SCHEMA
    )
    report = daily.join(
        assets, F.col("row_key") == F.concat(F.lit("dev-"), "hardware_id"), "left"
    ).select(
        *[*_DEVICE_DAY_KEYS, "reading_count", "mean_temperature", "min_voltage"],
        F.col("cf:name").alias("asset_name"),
        F.col("cf:active").alias("active"),
        *["repair_count", "repair_cost"],
    )
    return (
        Table(spark, f"{output_dir}/table", sort_by=_DEVICE_DAY_KEYS)
        .append(report)
        .read()
    )


def _aggregate_daily_readings(
    message_log: DataFrame, failures_table: Table
) -> DataFrame:
    """Compute partial aggregates per device and day for each sensor feed.

    Counts of failed messages by topic and reason are appended to ``failures_table``.
    """
    partial_aggregates = []
    for topic_filter in (payloads.SENSOR_CSV_TOPICS, payloads.SENSOR_JSON_TOPICS):
        decoder = payloads.TEXT_DECODERS[topic_filter]
        messages = (
            message_log.filter(topic_matches(F.col("topic"), topic_filter))
            .select(*MESSAGE_ID_COLUMNS, "payload")
            .distinct()
        )
        with cached(decoder.check(messages).drop("payload")) as checked:
            failures_table.append(
                decoder.failures(checked).groupBy("topic", "reason").count()
            )
            readings = decoder.rows(checked).withColumn(
                "report_day", F.col("ts").cast("date")
            )
            daily = readings.groupBy(*_DEVICE_DAY_KEYS).agg(
                F.count("*").alias("readings"),
                F.sum("temperature").alias("temperature_sum"),
                F.count("temperature").alias("temperatures"),
                F.min("voltage").alias("voltage"),
            )
            partial_aggregates.append(
                materialize(daily, "daily-readings").dropna(subset=_DEVICE_DAY_KEYS)
            )
    return reduce(DataFrame.union, partial_aggregates)
