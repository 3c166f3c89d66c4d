"""The live lap feed as tables: cleaned laps, a timing board, and messages set aside.

Each micro-batch is merged by key into the laps it touches. Which of two records of a lap counts depends only on their
broker time, partition and offset, all kept in the table, so the result is the same however the feed is cut into
batches, and a batch that runs again after a stop changes nothing. Laps are stored season by season; a batch rewrites
only the seasons it has laps of.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedup import latest_per_key
from pitwall.plans.silver import LAP_MS_RANGE, SILVER_KEYS, filter_range_or_null
from pitwall.sources.catalog import PART, publish, publish_parts, read_table, table_exists
from pitwall.streaming.lap_events import decode_value

LAP_KEY = SILVER_KEYS["lap_times"]
_LAP_DDL = ("season INT, round INT, driver_id STRING, lap_number INT, position INT, lap_time STRING, lap_time_ms INT, "
            "kafka_timestamp TIMESTAMP")
LAP_COLUMNS = [column.split()[0] for column in _LAP_DDL.split(", ")]
RECORD = ["topic", "partition", "offset"]
_ORDER = ["kafka_timestamp", "partition", "offset"]
LAPS, BOARD, QUARANTINE = "laps", "race_board", "unusable_records"


def decode_records(records: DataFrame) -> DataFrame:
    """Broker records with their message as ``data``, decoded by all tasks even if they come from one file or partition."""
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(tasks).withColumn("data", decode_value(F.col("value")))


def split_records(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded records as laps with their order columns, and the unusable records as they came.

    A record without a season, driver or lap number is unusable. Laps outside the plausible range are left out.
    """
    usable = F.expr("data.season is not null and data.driver_id is not null and data.lap_number is not null")
    laps = decoded.where(usable).select("data.*", F.col("timestamp").alias("kafka_timestamp"), "partition", "offset")
    return (filter_range_or_null(laps, "lap_time_ms", *LAP_MS_RANGE).select(*LAP_COLUMNS, "partition", "offset"),
            decoded.where(~usable).drop("data"))


def latest_laps(laps: DataFrame) -> DataFrame:
    """One row per driver lap: that of the latest broker time, then the larger partition and offset."""
    return latest_per_key(laps, LAP_KEY, F.struct(*_ORDER))


def _in_parts(rows: DataFrame) -> DataFrame:
    """Name each row's part, its season, and bring a part's rows together, so that it is written as few files."""
    return rows.withColumn(PART, F.col("season").cast("string")).hint("rebalance", F.col(PART))


def merge_laps(spark: SparkSession, lake: str, batch: DataFrame) -> list[str]:
    """Merge a batch of laps into the stored ones; returns the parts (seasons) it touched."""
    touched = [str(r.season) for r in batch.select("season").distinct().collect()]
    if table_exists(spark, lake, LAPS):
        batch = read_table(spark, lake, LAPS, parts=touched).unionByName(batch)
    publish_parts(spark, lake, LAPS, _in_parts(latest_laps(batch)))
    return touched


def race_board(laps: DataFrame) -> DataFrame:
    """The timing board of each race: one row per driver with laps done, last and best lap, and laps behind the leader."""
    known = laps.where(F.col("round").isNotNull())
    drivers = known.groupBy("season", "round", "driver_id").agg(
        F.max("lap_number").alias("laps_completed"), F.max_by(F.struct("position", "lap_time_ms"), "lap_number").alias("last"),
        F.min("lap_time_ms").alias("best_lap_ms"))
    leaders = drivers.groupBy("season", "round").agg(F.max("laps_completed").alias("most"))
    return drivers.join(leaders, ["season", "round"]).select(
        "season", "round", "driver_id", "laps_completed", "last.position", F.col("last.lap_time_ms").alias("last_lap_ms"),
        "best_lap_ms", (F.col("most") - F.col("laps_completed")).alias("laps_behind"))


def set_aside(spark: SparkSession, lake: str, unusable: DataFrame) -> None:
    """Add unusable records to the quarantine table, each once: a record is named by its topic, partition and offset.

    A part holds up to 2^20 offsets of one partition, so an addition rewrites little of a long quarantine.
    """
    place = F.concat_ws("_", "topic", "partition", F.floor(F.col("offset") / (1 << 20)).cast("string"))
    new = unusable.withColumn(PART, place)
    touched = [r[PART] for r in new.select(PART).distinct().collect()]
    if table_exists(spark, lake, QUARANTINE):
        new = new.unionByName(read_table(spark, lake, QUARANTINE, parts=touched).withColumn(PART, place))
    elif not touched:
        publish(spark, lake, {QUARANTINE: unusable.limit(0)})
        return
    publish_parts(spark, lake, QUARANTINE, new.dropDuplicates(RECORD))


def keep_laps(lake: str, with_board: bool = False) -> Callable[[DataFrame, int], None]:
    """A batch function for ``foreachBatch`` that keeps the laps and the quarantine, and the board if wanted, up to date."""
    def keep(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_records(batch).persist()
        try:
            laps, unusable = split_records(decoded)
            set_aside(spark, lake, unusable)
            touched = merge_laps(spark, lake, laps)
            if with_board:
                board = race_board(read_table(spark, lake, LAPS, parts=touched))
                publish_parts(spark, lake, BOARD, _in_parts(board))
        finally:
            decoded.unpersist()
    return keep


def run_live_laps(stream: DataFrame, lake: str, with_board: bool = False, once: bool = True, trigger_seconds: int = 10):
    """Start the job on a stream of broker records; tables and checkpoint lie in the folder ``lake`` and belong together.

    ``once`` processes what is there and stops; otherwise a batch runs every ``trigger_seconds``.
    """
    writer = stream.writeStream.foreachBatch(keep_laps(lake, with_board)).option("checkpointLocation", f"{lake}/_checkpoint")
    trigger = {"availableNow": True} if once else {"processingTime": f"{int(trigger_seconds)} seconds"}
    return writer.trigger(**trigger).start()


def read_laps(spark: SparkSession, lake: str) -> DataFrame:
    """The cleaned laps received so far; none before the first batch."""
    if not table_exists(spark, lake, LAPS):
        return spark.createDataFrame([], _LAP_DDL)
    return read_table(spark, lake, LAPS).select(LAP_COLUMNS)


def read_board(spark: SparkSession, lake: str) -> DataFrame:
    """The timing board as the last batch left it; empty before the first."""
    if not table_exists(spark, lake, BOARD):
        return race_board(read_laps(spark, lake))
    return read_table(spark, lake, BOARD)


def reconcile_laps(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Every lap of the streamed races on which the live feed and the batch laps disagree.

    ``finding`` is ``time_differs``, ``stream_only`` or ``batch_only``; a missing time differs from a number.
    """
    key = LAP_KEY
    live = streamed.where(F.col("round").isNotNull()).select(*key, F.col("lap_time_ms").alias("streamed_ms"), F.lit(True).alias("live"))
    races = live.select("season", "round").distinct()
    kept = batch.join(races, ["season", "round"], "left_semi").select(
        *key, F.col("lap_time_ms").alias("batch_ms"), F.lit(True).alias("kept"))
    finding = (F.when(F.col("kept").isNull(), "stream_only").when(F.col("live").isNull(), "batch_only")
               .when(~F.col("streamed_ms").eqNullSafe(F.col("batch_ms")), "time_differs"))
    return (live.join(kept, key, "full").select(*key, finding.alias("finding"), "streamed_ms", "batch_ms")
            .where("finding is not null"))
