"""Lap-event messages and the streaming landing job.

Encoding and decoding are plain DataFrame functions, usable on a batch or on
a stream. The landing job reads the feed from the earliest offset, decodes
each record and appends Parquet micro-batches; the checkpoint and the
output folder form one unit, so a restart resumes without duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitwall.functions.json import parse_strictly
from pitwall.operators.numbering import rank_bounded
from pitwall.schemas import LAP_EVENT_DDL, LAP_EVENT_RECORD_DDL

EVENT_FIELDS = ["season", "round", "driver_id", "lap_number", "position", "lap_time", "lap_time_ms",
                "event_timestamp"]
_JSON_TYPES = {"string": ["STRING"], "int": ["BIGINT"], "double": ["BIGINT", "DOUBLE"]}
DEFAULT_TRIGGER_SECONDS = 10


def encode_lap_events(silver_laps: DataFrame, season: int, round_: int, publish_time: float) -> DataFrame:
    """One race's laps as messages numbered ``seq`` from 0 in replay order.

    Replay order is lap number, then position (NULL last), then driver id.
    One race's laps are bounded by the race, so the replay order is one
    window. The key is the driver id in UTF-8; the value is a UTF-8 JSON object with
    all eight fields, NULLs written as JSON null.
    """
    race = silver_laps.where((F.col("season") == F.lit(season)) & (F.col("round") == F.lit(round_)))
    fields = race.select("season", "round", "driver_id", "lap_number", "position", "lap_time", "lap_time_ms",
                         F.lit(float(publish_time)).cast("double").alias("event_timestamp"))
    numbered = rank_bounded(fields, [F.asc_nulls_first("lap_number"), F.asc_nulls_last("position"),
                                     F.asc_nulls_last("driver_id")], "seq")
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return numbered.select((F.col("seq") - 1).cast("bigint").alias("seq"),
                           F.encode(F.col("driver_id"), "UTF-8").alias("key"),
                           F.encode(value, "UTF-8").alias("value"), *EVENT_FIELDS)


def publish_lap_events(messages: DataFrame, target: str, topic: str = "lap_events",
                       bootstrap_servers: str | None = None) -> None:
    """Write messages to a Kafka topic when servers are given, else to a Parquet folder of records."""
    records = messages.select("key", "value", F.lit(topic).alias("topic"))
    if bootstrap_servers:
        (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        records.write.mode("append").parquet(target)


def decode_value(value: Column) -> Column:
    """Struct of the eight event fields parsed from a UTF-8 JSON value.

    A field that is missing, JSON null or of another JSON type is NULL; a
    value that is not exactly one JSON object gives all fields NULL.
    """
    parsed = parse_strictly(value.cast("string"))
    fields = []
    for field in StructType.fromDDL(LAP_EVENT_DDL).fields:
        path, kind = f"$.v.{field.name}", field.dataType.simpleString()
        found = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
        right = found.startswith("DECIMAL") | found.isin(_JSON_TYPES[kind]) if kind == "double" else found.isin(
            _JSON_TYPES[kind])
        fields.append(F.when(right, F.try_variant_get(parsed, path, kind)).alias(field.name))
    return F.struct(*fields)


def decode_lap_events(records: DataFrame) -> DataFrame:
    """Flat typed rows from broker records; malformed messages stay as rows of NULLs."""
    decoded = records.select(decode_value(F.col("value")).alias("data"),
                             F.col("timestamp").alias("kafka_timestamp"))
    return decoded.select("data.*", "kafka_timestamp", F.current_timestamp().alias("_received_at"))


def event_landing_lag(records: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Per topic and partition, how long after its event time each record reached the broker.

    The delays' percentiles say how long a watermark must wait; ``max_behind_ms`` says by how much a record
    was older than one already read. For that, running maxima are taken within ranges of ``bucket``
    offsets and carried over from range to range, so no task sorts a whole partition. Records without an event
    time, or with one beyond any date, are counted but not measured.
    """
    feed = ["topic", "partition"]
    event = F.round(decode_value(F.col("value")).getField("event_timestamp") * 1000).try_cast("long")
    timed = records.select(*feed, "offset", event.alias("event_ms"), F.unix_millis("timestamp").alias("broker_ms"))
    timed = timed.withColumns({"delay": F.col("broker_ms") - F.col("event_ms"),
                               "range": F.floor(F.col("offset") / bucket)})
    before = Window.partitionBy(*feed).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy(*feed, "range").agg(F.max("event_ms").alias("top"))
               .select(*feed, "range", F.max("top").over(before).alias("carried")))
    inside = Window.partitionBy(*feed, "range").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("event_ms").over(inside), F.col("carried"))
    behind = timed.join(carried, [*feed, "range"]).withColumn("behind", F.greatest(latest - F.col("event_ms"), F.lit(0)))

    def share(p: float, name: str):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY delay)").cast("long").alias(name)

    measured = F.count("event_ms")
    return behind.groupBy(*feed).agg(
        F.count(F.lit(1)).alias("records"), measured.alias("measured"), F.min("delay").alias("min_delay_ms"),
        share(0.5, "median_delay_ms"), share(0.95, "p95_delay_ms"), share(0.99, "p99_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
        F.when(measured > 0, F.coalesce(F.max(F.when(F.col("event_ms").isNotNull(), F.col("behind"))), F.lit(0)))
        .cast("long").alias("max_behind_ms"))


def read_event_stream(spark: SparkSession, source: str, topic: str = "lap_events",
                      bootstrap_servers: str | None = None, max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the lap-event feed from the earliest offset, tolerating lost offsets.

    With ``bootstrap_servers`` it reads Kafka; otherwise ``source`` is a
    Parquet file or folder of records with the same columns, read as a
    file stream. The two limits split a backlog into several batches; nothing is left out.
    """
    if bootstrap_servers:
        kafka = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                 .option("subscribe", topic).option("startingOffsets", "earliest")
                 .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            kafka = kafka.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return kafka.load()
    reader = spark.readStream.schema(StructType.fromDDL(LAP_EVENT_RECORD_DDL))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, pattern = _stream_folder(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _stream_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single-file source becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return str(path.getParent().toString()), path.getName()
    return source, None


def land_event_stream(stream: DataFrame, output: str, checkpoint: str, once: bool = False,
                      trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> StreamingQuery:
    """Decode the stream and append Parquet micro-batches to ``output``.

    ``once`` processes what is available now and stops; otherwise a batch
    runs every ``trigger_seconds``. Keep ``checkpoint`` with ``output``: a
    fresh checkpoint over an old output would skip batch ids it already holds.
    """
    writer = (decode_lap_events(stream).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()
