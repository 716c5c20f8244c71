"""Parsing click-event records as a Kafka consumer lands them.

A record is (kafka_topic, kafka_partition, kafka_offset, kafka_ts, kafka_key,
payload); the payload is a flat JSON event.  Replays after a consumer restart
repeat a record exactly, so (topic, partition, offset) identifies it.
Parsing is one ``from_json`` with every field read as text (a JSON number
arrives as its literal text), then typed with ``try_cast``, so an odd value
nulls one field instead of failing the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["kafka_topic", "kafka_partition", "kafka_offset"]
KAFKA_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_ts"]
PAYLOAD_SCHEMA = ("event_id: string, event_type: string, customer_id: string, product_id: string, "
                  "session_id: string, timestamp: string, channel: string, app_version: string")
END_MARK = "end of payload"
# A time of day alone would be read as today's.
DATED = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
EVENT_COLUMNS = ["event_id", "event_type", "customer_id", "product_id", "session_id", "event_ts",
                 "channel", "app_version"]


def parse_payload(payload: Column) -> Column:
    """The payload parsed once: event fields as text, NULL when it is not exactly one JSON object.

    It is read as an element of an array, because the JSON reader ignores
    whatever follows a complete value; the array is complete only with the
    mark behind it.
    """
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"event_id":"{END_MARK}"}}]')),
                         f"array<struct<{PAYLOAD_SCHEMA}>>", {"allowSingleQuotes": "false"})
    # The inner function sees the parsed array as a value, so it is not parsed again for each use.
    return F.transform(F.array(listed), lambda events: F.when(
        (F.size(events) == 2) & (F.get(events, F.lit(1))["event_id"] == END_MARK), events[0]))[0]


def is_event_object(parsed: Column) -> Column:
    """True when the parsed payload was a well-formed JSON object (NULL payload: false)."""
    return parsed.isNotNull()


def is_json_object(payload: Column) -> Column:
    """True when the text is a well-formed JSON object (not NULL, array, scalar or truncated)."""
    return is_event_object(parse_payload(payload))


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def with_parsed_payload(records: DataFrame) -> DataFrame:
    """The records with their payload parsed as ``parsed``; its text stays only where that failed."""
    parsed = records.withColumn("parsed", parse_payload(F.col("payload")))
    return parsed.withColumn("payload", F.when(~is_event_object(F.col("parsed")), F.col("payload")))


def parse_events(records: DataFrame, parsed: Column | None = None) -> DataFrame:
    """Typed event columns for records whose payload is a JSON object.

    ``parsed`` is the column of parsed payloads, where the records have one.
    """
    parsed = parse_payload(F.col("payload")) if parsed is None else parsed
    return (records.select(*KAFKA_COLUMNS, parsed.alias("e"))
            .filter(is_event_object(F.col("e")))
            .select(*KAFKA_COLUMNS, "e.event_id", "e.event_type",
                    _integer(F.col("e.customer_id")).alias("customer_id"),
                    _integer(F.col("e.product_id")).alias("product_id"),
                    "e.session_id",
                    F.when(F.col("e.timestamp").rlike(DATED), F.col("e.timestamp").try_cast("timestamp")).alias("event_ts"),
                    "e.channel", "e.app_version"))


def unparsable_records(records: DataFrame, parsed: Column | None = None) -> DataFrame:
    """Records whose payload is NULL or not a JSON object (the quarantine); ``parsed`` as for the events."""
    parsed = parse_payload(F.col("payload")) if parsed is None else parsed
    return records.filter(~is_event_object(parsed)).select(
        *RECORD_ID, "kafka_ts", "payload")


def clickstream_bronze(records: DataFrame) -> DataFrame:
    """Each distinct record once, parsed; unparsable payloads are left out.

    Replayed copies are exact repeats, so keeping any one copy per record id
    is enough; on a stream the same call runs with a watermark (see
    ``retailsmith.streaming.clickstream``).
    """
    return parse_events(records.dropDuplicates(RECORD_ID))


def read_topic(spark, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream of records shaped like the landed topic table.

    Needs the Spark Kafka connector on the classpath.  The result feeds
    ``streaming.clickstream.stream_clickstream_bronze`` unchanged; the
    checkpoint then holds the consumed offsets.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("kafka_key"), F.col("value").cast("string").alias("payload"))
