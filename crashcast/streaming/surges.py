"""Hourly counts of predicted accidents, kept current from the prediction topic.

A prediction that is published again has the same bytes, at whatever position and
however late.  The stream remembers a digest of every valid payload it has counted,
without a time limit, so each counts once.  The counts themselves are keyed state
too: each micro-batch writes the hours it changed, with their new totals, so a
batch that is replayed writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashcast.functions import codes
from crashcast.functions import messages as msg
from crashcast.plans import messages as pm
from crashcast.session import keep_state_in_rocksdb, new_run_dir, use_utc
from crashcast.sources.tables import table_path
from crashcast.sources.topic import stream_topic
from crashcast.streaming import sinks

HOURLY_KEY = ["hour", "severity_rounded"]


def distinct_messages(records: DataFrame) -> DataFrame:
    """Valid messages as flat columns, each payload once; ``payload`` is its SHA-256 digest."""
    classified = pm.classified_records(records).where("reason IS NULL")
    return (classified.select(F.unhex(F.sha2("msg_value", 256)).alias("payload"), *msg.flat_decoded(classified))
            .dropDuplicates(["payload"]))


def hourly_counts(records: DataFrame) -> DataFrame:
    """``(hour, severity_rounded, predictions)`` of distinct valid messages; works on tables and streams."""
    timed = distinct_messages(records).where("emitted_at IS NOT NULL")
    return (timed.groupBy(F.date_trunc("hour", "emitted_at").alias("hour"),
                          codes.round_severity(F.col("severity")).alias("severity_rounded"))
            .agg(F.count(F.lit(1)).alias("predictions")))


def start_hourly_counts(records: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None,
                        snapshot_every: int = sinks.SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep the table of hourly counts under ``table_dir`` current."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upserts(batch, table_dir, HOURLY_KEY, batch_id, snapshot_every)

    keep_state_in_rocksdb(records.sparkSession)
    return (hourly_counts(records).writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def read_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts as of the latest batch."""
    return sinks.read_upserts(spark, table_dir, HOURLY_KEY)


def hourly_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per severity, maintained from the topic stream; returns the counts table."""
    use_utc(spark)
    out = new_run_dir(spark, "hourly_predictions_stream")
    records = stream_topic(spark, table_path(data_dir, "prediction_messages"))
    sinks.finish(start_hourly_counts(records, f"{out}/counts", f"{out}/_checkpoint", trigger={"availableNow": True}))
    return read_hourly_counts(spark, f"{out}/counts")


HOURLY_PREDICTIONS_SQL = f"""WITH {pm.CLASSIFIED_SQL}
SELECT date_trunc('hour', emitted_at) AS hour, floor(severity + 0.5)::INTEGER AS severity_rounded,
       count(DISTINCT msg_value) AS predictions
FROM decoded JOIN prediction_messages USING (msg_partition, msg_offset)
WHERE emitted_at IS NOT NULL GROUP BY ALL"""
