"""Incidents that open and clear, kept from the prediction topic.

Predictions for one location whose spans overlap or touch are one incident.  New
predictions may extend, join or reopen incidents however late they come: each
micro-batch takes up the incidents at the locations it touches, joins its own spans
to them, and writes what changed to an upsert log.  An incident that went into an
earlier one leaves a row without messages behind, which readers skip.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.functions import codes, times
from crashcast.operators.spans import join_overlapping
from crashcast.plans import messages as pm
from crashcast.session import keep_state_in_rocksdb, new_run_dir, use_utc
from crashcast.sources.tables import table_path
from crashcast.sources.topic import stream_topic
from crashcast.streaming import sinks
from crashcast.streaming.surges import distinct_messages

PLACE = ["lat", "lng"]
KEY = [*PLACE, "opened_at"]
TOTALS = {"messages": F.sum, "severity_rounded": F.max}


def message_spans(messages: DataFrame) -> DataFrame:
    """Each message as a span from its time to ``duration`` minutes later; unreadable ones are left out."""
    start = times.parse_time("time")
    severity = codes.round_severity(F.col("severity"))
    return (messages.where(F.col("duration") > 0)
            .select(*PLACE, start.alias("opened_at"), "duration", F.lit(1).cast("long").alias("messages"),
                    F.when(codes.is_known_severity(severity), severity).alias("severity_rounded"))
            .where("opened_at IS NOT NULL")
            .withColumn("clears_at", F.timestamp_micros(F.unix_micros("opened_at") + F.col("duration").cast("long") * 60_000_000))
            .drop("duration"))


def join_incidents(spans: DataFrame) -> DataFrame:
    return join_overlapping(spans, PLACE, "opened_at", "clears_at", TOTALS).select(*KEY, "clears_at", *TOTALS)


def _same_place(a: DataFrame, b: DataFrame, how: str, keys=tuple(PLACE)) -> DataFrame:
    return a.join(b.select(*keys).distinct(), list(keys), how)


def _earlier_incidents(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The incidents as they were before a batch, also when the batch is replayed."""
    try:
        return sinks.read_upserts(spark, folder, KEY, below=batch_id, before=batch_id).where("messages IS NOT NULL")
    except FileNotFoundError:
        return None


def start_incident_log(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       snapshot_every: int = sinks.SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep all incidents under ``out/incidents``, the open ones alone under ``out/open`` and
    the latest time of any message under ``out/clock``."""
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clock = batch.select(F.max("emitted_at").alias("latest"))
            before = sinks.latest_version(spark, f"{out}/clock", below=batch_id)
            if before is not None:
                clock = clock.unionByName(before.select("latest")).agg(F.max("latest").alias("latest"))
            sinks.write_slot(clock.coalesce(1), f"{out}/clock", batch_id)

            spans = message_spans(batch)
            known = _earlier_incidents(spark, f"{out}/incidents", batch_id)
            changed = join_incidents(spans)
            if known is not None:
                touched = _same_place(known, spans, "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
                now = join_incidents(touched.unionByName(join_incidents(spans)))
                gone = _same_place(touched, now, "left_anti", tuple(KEY)).select(
                    *KEY, *[F.lit(None).cast(touched.schema[c].dataType).alias(c) for c in ("clears_at", *TOTALS)])
                changed = now.unionByName(gone)
            sinks.write_upserts(changed, f"{out}/incidents", KEY, batch_id, snapshot_every)
            if known is not None:
                touched.unpersist()

            # Only incidents of this batch can open; others can only clear as time moves on.
            written = spark.read.parquet(f"{out}/incidents/log").where(F.col(sinks.BATCH_COL) == batch_id)
            still = written.where("messages IS NOT NULL").select(*KEY, "clears_at", *TOTALS)
            previous = sinks.latest_version(spark, f"{out}/open", below=batch_id)
            if previous is not None:
                still = still.unionByName(_same_place(previous.drop(sinks.BATCH_COL), written, "left_anti", tuple(KEY)))
            sinks.write_slot(still.where(_is_open(latest_time(spark, out))), f"{out}/open", batch_id)
        finally:
            batch.unpersist()

    keep_state_in_rocksdb(records.sparkSession)
    return (distinct_messages(records).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def _is_open(latest) -> Column:
    """Whether an incident clears after the latest message; without any message time nothing has cleared."""
    return F.coalesce(F.col("clears_at") > F.lit(latest).cast("timestamp"), F.lit(True))


def latest_time(spark: SparkSession, out: str):
    """The latest time at which any valid message was emitted; None when none has a time."""
    clock = sinks.latest_version(spark, f"{out}/clock")
    return clock and clock.first()["latest"]


def read_incidents(spark: SparkSession, out: str) -> DataFrame:
    """All incidents as of the latest batch."""
    incidents = sinks.read_upserts(spark, f"{out}/incidents", KEY).where("messages IS NOT NULL")
    return incidents.select(*KEY, "clears_at", *TOTALS, _is_open(latest_time(spark, out)).alias("is_open"))


def read_open_incidents(spark: SparkSession, out: str) -> DataFrame:
    """The incidents that are still open, for the map."""
    return sinks.latest_version(spark, f"{out}/open").drop(sinks.BATCH_COL)


def incident_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents maintained from the topic stream; returns the incident table."""
    use_utc(spark)
    out = new_run_dir(spark, "incident_log_stream")
    records = stream_topic(spark, table_path(data_dir, "prediction_messages"))
    sinks.finish(start_incident_log(records, out, f"{out}/_checkpoint", trigger={"availableNow": True}))
    return read_incidents(spark, out)


INCIDENT_LOG_SQL = rf"""WITH {pm.CLASSIFIED_SQL},
single AS (
  SELECT DISTINCT ON (msg_value) decoded.*,
    CASE WHEN regexp_full_match(time, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{9}})?')
         THEN try_strptime(time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%n']) END::TIMESTAMP AS s,
    floor(severity + 0.5)::INTEGER AS level
  FROM decoded JOIN prediction_messages USING (msg_partition, msg_offset)
),
spans AS (SELECT *, s + to_minutes(duration) AS e FROM single WHERE s IS NOT NULL AND duration > 0),
reached AS (
  SELECT *, max(e) OVER (PARTITION BY lat, lng ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM spans
),
runs AS (
  SELECT *, sum(CASE WHEN s <= r THEN 0 ELSE 1 END) OVER (PARTITION BY lat, lng ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run FROM reached
)
SELECT lat, lng, min(s) AS opened_at, max(e) AS clears_at, count(*) AS messages,
       max(level) FILTER (WHERE level BETWEEN 1 AND 4) AS severity_rounded,
       max(e) > (SELECT max(emitted_at) FROM decoded) AS is_open
FROM runs GROUP BY lat, lng, run"""
