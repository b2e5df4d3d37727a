"""Physical plans: scans prune and push down, scoring stays narrow and JVM-side."""

from crashcast.plans import history
from crashcast.session import model_dir
from crashcast.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_are_read_without_a_shuffle(spark, sf0001):
    assert "Exchange" not in _plan(read_table(spark, sf0001, "incoming_accidents"))


def test_vocabularies_scan_the_input_once(spark, sf0001):
    from crashcast.operators import vocabulary
    df = read_table(spark, sf0001, "accident_history")
    vocab = vocabulary.learn_vocabularies(df)
    assert "FileScan parquet" not in _plan(vocab)


def test_count_scan_reads_one_column(spark, sf0001):
    plan = _plan(history.city_value_counts(spark, sf0001))
    assert "ReadSchema: struct<city:string>" in plan


def test_positive_duration_filter_reaches_scan_columns_only(spark, sf0001):
    plan = _plan(history.positive_durations(spark, sf0001))
    assert "ReadSchema: struct<id:string,start_time:string,end_time:string>" in plan


def test_work_dir_is_stable(spark):
    from crashcast.session import model_dir, work_dir
    assert work_dir(spark) == work_dir(spark)
    assert model_dir(spark, "/data/a") == model_dir(spark, "/data/a/")
    assert model_dir(spark, "/data/a") != model_dir(spark, "/data/b")
