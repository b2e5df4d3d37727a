"""Sources: CSV with a declared schema, in-memory records, topic files."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from crashcast.sources.schemas import ACCIDENT_HISTORY
from crashcast.sources.tables import read_csv, read_table


def test_csv_with_declared_schema_round_trips(spark, sf0001):
    table = read_table(spark, sf0001, "accident_history")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "history")
    table.withColumn("weather_timestamp", F.date_format("weather_timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS")) \
        .write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(out)
    back = read_csv(spark, out, ACCIDENT_HISTORY)
    assert back.schema == ACCIDENT_HISTORY
    cols = ["id", "severity", "start_time", "start_lat", "city", "junction", "weather_timestamp"]

    def norm(df):
        return sorted(map(repr, df.select(*cols).collect()))

    assert norm(back) == norm(table)


def test_csv_quotes_nulls_and_headers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "rows.csv"), "w") as out:
        # Made-up rows for the test.
        out.write('id,note,n\n1,"he said ""stop, now"" twice",5\n2,,6\n3,"",7\n')
    rows = read_csv(spark, folder, "id int, note string, n int").collect()
    assert [tuple(r) for r in rows] == [(1, 'he said "stop, now" twice', 5), (2, None, 6), (3, "", 7)]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, folder, "note string, id int, n int").collect()


def test_command_line_job_writes_its_result(spark, sf0001):
    from crashcast import cli
    from crashcast.plans import history

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    cli.run_job(spark, "slot_duration_summary", sf0001, out)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(
        map(tuple, history.slot_duration_summary(spark, sf0001).collect()))


class Connector:
    """Stands in for a Kafka reader or writer: notes its format and options, and loads made-up records."""

    def __init__(self, records=None):
        self.records, self.given = records, {}
        self.read = self.readStream = self.write = self

    def format(self, name):
        self.given["format"] = name
        return self

    def options(self, **options):
        self.given.update(options)
        return self

    def load(self):
        return self.records

    def save(self):
        self.given["saved"] = True

    def select(self, column):
        self.given["selected"] = str(column)
        return self


def test_a_failed_map_stream_stops_the_others(spark, sf0001, monkeypatch):
    from crashcast import cli
    from crashcast.streaming import topic

    def fail(*_args, **_named):
        raise OSError("made-up failure of one stream")

    folder = os.path.join(tempfile.mkdtemp(prefix="serve-"), "topic")
    read_table(spark, sf0001, "prediction_messages").limit(20).write.parquet(folder)
    monkeypatch.setattr(topic.sinks, "write_slot", fail)
    with pytest.raises(Exception, match="made-up failure"):
        cli.serve_map_state(spark, folder, os.path.join(os.path.dirname(folder), "out"), 1.0, {})
    assert not spark.streams.active
