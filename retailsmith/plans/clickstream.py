"""Click-event silver table and app analytics.

Silver keeps one row per event id (the copy first landed on the topic) with
a standard event type.  The analytics are per-session and per-product
aggregates.  Each is a grouped aggregate with a partial step, so the heavy
monitoring account, or a product that draws most views, is pre-combined
before any shuffle; ordered funnel steps join events to one-row-per-session
aggregates instead of collecting a session's events into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailsmith.functions.cleanse import clean_event_type
from retailsmith.operators.dedup import first_per_key
from retailsmith.sources.clickstream import RECORD_ID, is_event_object, parse_payload

SILVER_COLUMNS = ["event_id", "event_type", "customer_id", "product_id", "session_id", "event_ts",
                  "channel", "app_version", "kafka_ts"]
VIEW, CART, PURCHASE = "product_view", "add_to_cart", "purchase"


def standardize_events(events: DataFrame) -> DataFrame:
    """Standard event type (unknown types dropped) and lower-cased channel."""
    return (events.withColumn("event_type", clean_event_type("event_type"))
            .filter(F.col("event_type").isNotNull())
            .withColumn("channel", F.lower(F.trim("channel")))
            .select(*SILVER_COLUMNS))


def clickstream_silver_events(bronze: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest (kafka_ts, partition, offset)."""
    with_id = bronze.filter(F.col("event_id").isNotNull())
    first = first_per_key(with_id, ["event_id"], ["kafka_ts", "kafka_partition", "kafka_offset"])
    return standardize_events(first)


def _timed_sessions(events: DataFrame) -> DataFrame:
    return events.filter(F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())


def clickstream_funnel(events: DataFrame) -> DataFrame:
    """Daily sessions that viewed, then carted, then purchased, in that order.

    Per session: v = first view; c = first cart at or after v; a purchase at
    or after c completes the funnel, which is the same as "the latest
    purchase is at or after c".  So two passes suffice: the first views per
    session, then one join of the cart and purchase events to them and one
    aggregate.  Both are grouped aggregates with partial steps, and the join
    is against one row per session.
    """
    ev = _timed_sessions(events).select("session_id", "event_type", "event_ts")
    viewed = (ev.filter(F.col("event_type") == VIEW).groupBy("session_id")
              .agg(F.min("event_ts").alias("v")))
    later = (ev.filter(F.col("event_type").isin(CART, PURCHASE)).join(viewed, "session_id")
             .filter(F.col("event_ts") >= F.col("v")))
    is_cart = F.col("event_type") == CART
    steps = later.groupBy("session_id").agg(
        F.min(F.when(is_cart, F.col("event_ts"))).alias("c"),
        F.max(F.when(~is_cart, F.col("event_ts"))).alias("last_purchase"))
    s = viewed.join(steps, "session_id", "left")
    purchased = F.col("c").isNotNull() & (F.col("last_purchase") >= F.col("c"))
    return (s.groupBy(F.to_date("v").alias("SessionDate"))
            .agg(F.count("*").alias("Viewed"), F.count("c").alias("Carted"),
                 F.count_if(purchased).alias("Purchased")))


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Daily share of carted sessions with no purchase at or after their last cart."""
    ev = _timed_sessions(events).filter(F.col("event_type").isin(CART, PURCHASE))
    is_cart = F.col("event_type") == CART
    per = (ev.groupBy("session_id")
           .agg(F.min(F.when(is_cart, F.col("event_ts"))).alias("first_cart"),
                F.max(F.when(is_cart, F.col("event_ts"))).alias("last_cart"),
                F.max(F.when(~is_cart, F.col("event_ts"))).alias("last_purchase"))
           .filter(F.col("first_cart").isNotNull()))
    abandoned = F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("last_cart"))
    return (per.groupBy(F.to_date("first_cart").alias("CartDate"))
            .agg(F.count("*").alias("carted_sessions"), F.count_if(abandoned).alias("abandoned_sessions"))
            .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("carted_sessions")))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: who, when, how long and what happened.

    The first event is the smallest (NULL time last, time, event id).  One
    grouped aggregate; measured faster than splitting it into per-product
    and per-session steps, whose struct minimums need sort-based aggregation
    twice.
    """
    ev = events.filter(F.col("session_id").isNotNull())
    position = F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("event_id"))
    known = F.when(F.col("customer_id").isNotNull(), position)
    t = F.col("event_type")
    s = ev.groupBy("session_id").agg(
        F.min_by("customer_id", known).alias("customer_id"),
        F.min_by("channel", position).alias("channel"),
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count("*").alias("events"), F.count_if(t == VIEW).alias("views"),
        F.count_if(t == CART).alias("carts"), F.count_if(t == PURCHASE).alias("purchases"),
        F.count_distinct("product_id").alias("products"))
    duration = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    return s.select("session_id", "customer_id", "channel", "start_ts", "end_ts",
                    duration.alias("duration_seconds"), "events", "views", "carts", "purchases", "products")


def product_view_conversion(events: DataFrame) -> DataFrame:
    """Per product: views, carts, purchases and the share of viewing sessions that bought it.

    Aggregated first per (product, session), then per product, so session
    counts need no distinct aggregate and a heavily viewed product is spread
    over its sessions in the first step.
    """
    ev = events.filter(F.col("product_id").isNotNull())
    t = F.col("event_type")
    per_session = ev.groupBy("product_id", "session_id").agg(
        F.count_if(t == VIEW).alias("views"), F.count_if(t == CART).alias("carts"),
        F.count_if(t == PURCHASE).alias("purchases"))
    known = F.col("session_id").isNotNull()
    p = per_session.groupBy("product_id").agg(
        F.sum("views").cast("bigint").alias("views"), F.sum("carts").cast("bigint").alias("carts"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count_if(known & (F.col("views") > 0)).alias("view_sessions"),
        F.count_if(known & (F.col("purchases") > 0)).alias("purchase_sessions"))
    return p.withColumn("conversion", F.try_divide(F.col("purchase_sessions").cast("double"),
                                                   F.nullif(F.col("view_sessions"), F.lit(0))))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events, sessions and customers per UTC hour and event type."""
    ev = events.filter(F.col("event_ts").isNotNull())
    start = F.date_trunc("hour", "event_ts")
    return (ev.groupBy(start.alias("window_start"), "event_type")
            .agg(F.count("*").alias("events"), F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("customer_id").alias("customers"))
            .select("window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end"),
                    "event_type", "events", "sessions", "customers"))


def approx_daily_active_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identified customers per day (rsd 1%)."""
    ev = events.filter(F.col("event_ts").isNotNull() & F.col("customer_id").isNotNull())
    return (ev.groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers")))


def approx_top_viewed_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products with their view counts.

    Counting per product is a partial aggregate whose output has one row per
    product, so the exact count costs no more than a sketch would here; the
    top ``k`` is taken without a global sort (take-ordered).
    """
    views = (events.filter((F.col("event_type") == VIEW) & F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count("*").cast("double").alias("views")))
    return views.orderBy(F.col("views").desc(), F.col("product_id")).limit(k)


def clickstream_delivery_report(records: DataFrame) -> DataFrame:
    """Daily delivery health of the topic: replays, re-sends, unparsable and late records.

    Replays are exact copies, so distinct records are counted by their id; what
    the report needs is taken from the payloads first, so these are not shuffled.
    """
    facts = records.select(*RECORD_ID, "kafka_ts", parse_payload(F.col("payload")).alias("e")).select(
        *RECORD_ID, F.struct("kafka_ts", is_event_object(F.col("e")).alias("ok"), "e.event_id",
                             F.col("e.timestamp").try_cast("timestamp").alias("event_ts")).alias("fact"))
    copies = (facts.groupBy(*RECORD_ID).agg(F.count("*").alias("_copies"), F.first("fact").alias("fact"))
              .select(*RECORD_ID, "_copies", "fact.*"))
    ok = F.col("ok")
    per_day = (copies.groupBy(F.to_date("kafka_ts").alias("kafka_date"))
               .agg(F.sum("_copies").alias("records"), F.count("*").alias("distinct_records"),
                    F.count_if(~ok).alias("unparsable")))
    parsed = copies.filter(ok).select(*RECORD_ID, "kafka_ts", "event_id", "event_ts")
    pos = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    first = (parsed.filter(F.col("event_id").isNotNull()).groupBy("event_id")
             .agg(F.min(pos).alias("_first")))
    flagged = (parsed.join(first, "event_id", "left")
               .select(F.to_date("kafka_ts").alias("kafka_date"),
                       F.coalesce(pos > F.col("_first"), F.lit(False)).alias("_resent"),
                       F.coalesce(F.col("event_ts") < F.col("kafka_ts") - F.expr("interval 10 minutes"),
                                  F.lit(False)).alias("_late")))
    health = flagged.groupBy("kafka_date").agg(F.count_if("_resent").alias("resent"),
                                               F.count_if("_late").alias("late"))
    j = per_day.join(health, "kafka_date", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("kafka_date", F.col("records").cast("bigint").alias("records"), "distinct_records",
                    (F.col("records") - F.col("distinct_records")).cast("bigint").alias("replayed"),
                    "unparsable", F.coalesce("resent", zero).alias("resent"),
                    F.coalesce("late", zero).alias("late"))
