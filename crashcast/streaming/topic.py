"""Streaming jobs over the prediction topic: consume, relay, per-location state
and the event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.functions import messages as msg
from crashcast.operators import map_state
from crashcast.plans import messages as pm
from crashcast.session import keep_state_in_rocksdb, new_run_dir, use_utc
from crashcast.sources.tables import table_path
from crashcast.sources.topic import stream_topic, write_messages
from crashcast.streaming import sinks


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_topic(spark, table_path(data_dir, "prediction_messages"))


# --- consume -------------------------------------------------------------------


def start_consumer(records: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Copy every topic record, value as UTF-8 text, into an exactly-once file sink."""
    rows = records.select("msg_partition", "msg_offset", "msg_time",
                          msg.readable_text(F.col("msg_value")).alias("value"))
    return (rows.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def consume_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record once, from the earliest offsets, resumable from the checkpoint."""
    out = new_run_dir(spark, "consume_messages")
    sinks.finish(start_consumer(_topic(spark, data_dir), f"{out}/records", f"{out}/_checkpoint",
                                trigger={"availableNow": True}))
    return spark.read.parquet(f"{out}/records")


# --- relay ---------------------------------------------------------------------


def start_relay(records: DataFrame, sink_dirs: Sequence[str | dict[str, str]], rejects_dir: str,
                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each valid message's original text to every sink; rejects go aside.

    A sink is a folder (rows keyed by topic position, one folder per batch id)
    or a dict of Kafka options (the value is republished unkeyed; at least once).
    """
    def relay(batch: DataFrame, batch_id: int) -> None:
        c = pm.classified_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = c.filter(F.col("reason").isNull()).select(*pm.KEY, "value")
            for sink in sink_dirs:
                if isinstance(sink, dict):
                    write_messages(valid, fmt="kafka", options=sink)
                else:
                    sinks.write_batch(valid, sink, batch_id)
            rejects = c.filter(F.col("reason").isNotNull()).select(
                *pm.KEY, "reason", msg.readable_text(F.col("msg_value")).alias("raw"))
            sinks.write_batch(rejects, rejects_dir, batch_id)
        finally:
            c.unpersist()

    return (records.writeStream.foreachBatch(relay).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


RELAY_SINKS = ("sink_a", "sink_b")


def relay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages relayed unchanged to two subscriber sinks; returns the first sink."""
    out = new_run_dir(spark, "relay_messages")
    sink_dirs = [f"{out}/{s}" for s in RELAY_SINKS]
    sinks.finish(start_relay(_topic(spark, data_dir), sink_dirs, f"{out}/rejects",
                             f"{out}/_checkpoint", trigger={"availableNow": True}))
    return spark.read.parquet(sink_dirs[0]).drop(sinks.BATCH_COL)


# --- per-location state ------------------------------------------------------------

LOCATION = ["lat", "lng"]


def start_location_state(records: DataFrame, state_dir: str, rejects_dir: str, checkpoint: str,
                         trigger: dict | None = None,
                         snapshot_every: int = sinks.SNAPSHOT_EVERY) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep per-location map state with a streaming aggregate.

    The state lives in the stream's state store (keyed by exact location; the
    RocksDB provider suits large key counts).  In update mode each micro-batch
    emits only the locations it changed, and ``foreachBatch`` adds them to an
    upsert log under ``state_dir``, which is folded into a snapshot every
    ``snapshot_every`` batches.  Reading the table takes each location's row from
    its latest batch.  A second query on the same source sends rejects aside.
    """
    decoded = pm.decoded_from(records)
    state = (map_state.with_display_fields(decoded).groupBy("lat", "lng")
             .agg(*map_state.state_aggregates()))
    flat = state.select(*map_state.state_columns(["lat", "lng"], map_state.LOCATION_FIELDS),
                        "last_emitted_at")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upserts(batch, state_dir, LOCATION, batch_id, snapshot_every)

    opts = trigger or {"processingTime": "2 seconds"}
    keep_state_in_rocksdb(records.sparkSession)
    q_state = (flat.writeStream.outputMode("update").foreachBatch(upsert)
               .option("checkpointLocation", f"{checkpoint}/state").trigger(**opts).start())
    q_rejects = (pm.rejects_from(records).writeStream.format("parquet").option("path", rejects_dir)
                 .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**opts).start())
    return q_state, q_rejects


def read_location_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state table: per location, its row from the latest batch that changed it."""
    return sinks.read_upserts(spark, state_dir, LOCATION)


def latest_by_location_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location map state maintained from the topic stream; returns the state table."""
    out = new_run_dir(spark, "latest_by_location_stream")
    for q in start_location_state(_topic(spark, data_dir), f"{out}/state", f"{out}/rejects",
                                  f"{out}/_checkpoint", trigger={"availableNow": True}):
        sinks.finish(q)
    return read_location_state(spark, f"{out}/state")


def location_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-location map state from a log that is folded into a snapshot after every batch."""
    out = new_run_dir(spark, "location_state_compaction")
    for q in start_location_state(_topic(spark, data_dir), f"{out}/state", f"{out}/rejects",
                                  f"{out}/_checkpoint", trigger={"availableNow": True}, snapshot_every=1):
        sinks.finish(q)
    return read_location_state(spark, f"{out}/state")


# --- event log -------------------------------------------------------------------


def start_event_log(records: DataFrame, log_dir: str, checkpoint: str,
                    n: int = map_state.EVENT_LOG_SIZE, trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest ``n`` known-severity events, merging each batch with the previous log.

    Version ``b`` of the log is computed from the latest version before ``b``
    and batch ``b``'s events, and replaces the older of two slots; replaying
    batch ``b`` recomputes the same version from the other slot, so entries are
    never duplicated and the log's storage stays constant.
    """
    cols = ["position", *pm.KEY, "emitted_at", "summary"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = map_state.with_display_fields(pm.decoded_from(batch)).filter("known")
        # Describe only this batch's newest n: no older event can enter the log.
        newest = map_state.recent_events(decoded, n)
        events = map_state.describe(newest).select(*pm.KEY, "emitted_at", "summary")
        previous = sinks.latest_version(spark, log_dir, below=batch_id)
        if previous is not None:
            events = events.unionByName(previous.select(*pm.KEY, "emitted_at", "summary"))
        log = map_state.recent_events(events, n).select(*cols)
        sinks.write_slot(log, log_dir, batch_id)

    return (records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def read_event_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The event log as of the latest merged batch."""
    log = sinks.latest_version(spark, log_dir)
    if log is None:
        raise FileNotFoundError(f"no event log under {log_dir}")
    return log.drop(sinks.BATCH_COL)


def recent_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-entry event log kept current from the topic stream; returns the log table."""
    out = new_run_dir(spark, "recent_events_stream")
    sinks.finish(start_event_log(_topic(spark, data_dir), f"{out}/log", f"{out}/_checkpoint",
                                 trigger={"availableNow": True}))
    return read_event_log(spark, f"{out}/log")
