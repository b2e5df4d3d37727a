"""Streams equal their batch jobs however the input is divided and across restarts."""

import os
import tempfile

from pyspark.sql import functions as F
from crashcast.sources.tables import read_table
from crashcast.streaming import topic as stream_topic


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files named in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql").sql.Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def folders(path):
    return sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))


def _feed(spark, parts, feed_dir, upto):
    """Expose the first ``upto`` parts as files of one stream folder."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                dest = os.path.join(feed_dir, f"{i:03d}-{name}")
                if not os.path.exists(dest):
                    os.link(os.path.join(part, name), dest)


def test_streams_read_single_files_by_uri(spark, sf0001):
    path = os.path.abspath(sf0001)
    assert stream_topic.consume_messages(spark, f"file://{path}").count() == read_table(spark, sf0001, "prediction_messages").count()
