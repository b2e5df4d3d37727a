"""Command line: run a job and store its result, or run a streaming service.

    spark-submit crashcast/cli.py job train_models DATA_DIR OUT
    spark-submit crashcast/cli.py serve-scoring DATA_DIR INCOMING OUT [--trigger-seconds 2]
    spark-submit crashcast/cli.py serve-map-state TOPIC OUT [--trigger-seconds 2]
    spark-submit crashcast/cli.py serve-relay TOPIC OUT [--trigger-seconds 2]

``job`` runs one batch job over the tables in DATA_DIR and writes its result
as Parquet to OUT.  ``serve-scoring`` scores records arriving as files under
INCOMING, publishing messages under OUT (and to Kafka with ``--kafka-option``),
until stopped.  ``serve-map-state`` keeps per-location state, the event log,
hourly counts and incidents from the prediction topic under OUT, until stopped.  ``serve-relay``
passes each valid message of the topic on, unchanged, under OUT.  Streaming
services resume from their checkpoints under OUT after a restart.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashcast.plans import history, importance, incoming, messages, monitoring, scoring, tuning
from crashcast.streaming import vocabularies

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_accident_history": history.load_accident_history,
    "training_labels": history.training_labels,
    "vocabulary_snapshot": history.vocabulary_snapshot,
    "category_indexes": history.category_indexes,
    "slot_duration_summary": history.slot_duration_summary,
    "hour_band_severity": history.hour_band_severity,
    "severity_by_weather_family": history.severity_by_weather_family,
    "enriched_incoming_records": incoming.enriched_incoming_records,
    "build_scoring_features": incoming.build_scoring_features,
    "unscorable_records": incoming.unscorable_records,
    "train_models": scoring.train_models,
    "score_batch": scoring.score_batch,
    "attach_predictions": scoring.attach_predictions,
    "decode_messages": messages.decode_messages,
    "message_rejects": messages.message_rejects,
    "latest_by_location": messages.latest_by_location,
    "location_cell_state": messages.location_cell_state,
    "recent_events": messages.recent_events,
    "tune_models": tuning.tune_models,
    "feature_importance": importance.feature_importance,
    "refresh_vocabularies": vocabularies.refresh_vocabularies,
    "feature_drift": monitoring.feature_drift,
    "duration_outcomes": monitoring.duration_outcomes,
    "locate_unknown_cities": monitoring.locate_unknown_cities,
    "daily_open_accidents": monitoring.daily_open_accidents,
}


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def run_job(spark: SparkSession, name: str, data_dir: str, out: str) -> None:
    """Write the job's result to ``out``; an existing ``out`` is an error, never replaced."""
    JOBS[name](spark, data_dir).write.mode("errorifexists").parquet(out)


def serve_scoring(spark: SparkSession, data_dir: str, source: str, out: str,
                  trigger_seconds: float, kafka: dict[str, str]) -> None:
    from crashcast.plans import models as mdl
    from crashcast.session import model_dir, use_utc
    from crashcast.sources.schemas import INCOMING_ACCIDENTS
    from crashcast.sources.tables import stream_parquet
    from crashcast.streaming.scoring import start_score_stream

    use_utc(spark)
    models = mdl.load_or_train(spark, data_dir, model_dir(spark, data_dir))
    records = stream_parquet(spark, source, INCOMING_ACCIDENTS)
    query = start_score_stream(records, models, out, f"{out}/_checkpoint",
                               topic_format="kafka" if kafka else None, topic_options=kafka,
                               trigger={"processingTime": f"{trigger_seconds} seconds"})
    query.awaitTermination()


def serve_map_state(spark: SparkSession, topic: str, out: str, trigger_seconds: float,
                    kafka: dict[str, str]) -> None:
    from crashcast.session import use_utc
    from crashcast.sources.topic import stream_topic
    from crashcast.streaming.incidents import start_incident_log
    from crashcast.streaming.surges import start_hourly_counts
    from crashcast.streaming.topic import start_event_log, start_location_state

    use_utc(spark)
    records = (stream_topic(spark, fmt="kafka", options=kafka) if kafka
               else stream_topic(spark, topic))
    trigger = {"processingTime": f"{trigger_seconds} seconds"}
    start_location_state(records, f"{out}/state", f"{out}/rejects", f"{out}/_checkpoint", trigger)
    start_event_log(records, f"{out}/log", f"{out}/_checkpoint/log", trigger=trigger)
    start_hourly_counts(records, f"{out}/hourly", f"{out}/_checkpoint/hourly", trigger)
    start_incident_log(records, f"{out}/incidents", f"{out}/_checkpoint/incidents", trigger)
    try:
        spark.streams.awaitAnyTermination()
    finally:  # one that ends or fails takes the others along, so that a restart resumes them all
        for query in spark.streams.active:
            query.stop()


def serve_relay(spark: SparkSession, topic: str, out: str, trigger_seconds: float,
                kafka: dict[str, str]) -> None:
    from crashcast.sources.topic import stream_topic
    from crashcast.streaming.topic import start_relay

    records = stream_topic(spark, fmt="kafka", options=kafka) if kafka else stream_topic(spark, topic)
    start_relay(records, [f"{out}/messages"], f"{out}/rejects", f"{out}/_checkpoint",
                trigger={"processingTime": f"{trigger_seconds} seconds"}).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashcast")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a batch job and write its result as Parquet")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("data_dir")
    job.add_argument("out")
    for name in ("serve-scoring", "serve-map-state", "serve-relay"):
        svc = sub.add_parser(name)
        if name == "serve-scoring":
            svc.add_argument("data_dir", help="tables the models are trained on")
        svc.add_argument("source", help="folder of arriving records (ignored with Kafka options)")
        svc.add_argument("out")
        svc.add_argument("--trigger-seconds", type=float, default=2.0)
        svc.add_argument("--kafka-option", action="append", default=[],
                         help="KEY=VALUE passed to the Kafka source or sink")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"crashcast-{args.command}").getOrCreate()
    if args.command == "job":
        run_job(spark, args.name, args.data_dir, args.out)
    elif args.command == "serve-scoring":
        serve_scoring(spark, args.data_dir, args.source, args.out, args.trigger_seconds,
                      _options(args.kafka_option))
    elif args.command == "serve-relay":
        serve_relay(spark, args.source, args.out, args.trigger_seconds, _options(args.kafka_option))
    else:
        serve_map_state(spark, args.source, args.out, args.trigger_seconds,
                        _options(args.kafka_option))


if __name__ == "__main__":
    main()
