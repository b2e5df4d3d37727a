"""Shuffling keeps every value as often as it was; unused features have no importance."""

from collections import Counter

import pytest

from crashcast.operators.shuffling import with_shuffled_values
from crashcast.plans import importance


@pytest.mark.parametrize("count,per_group", [(1, 100), (3, 100), (500, 100_000), (500, 60)])
def test_shuffling_keeps_the_values_of_each_feature(spark, count, per_group):
    rows = [(f"r{i % 7 if i % 3 else i}", [float(i % 5), float(i % 7), 1.0, float(i)]) for i in range(count)]
    rows += rows[:1] * 40  # many copies of one row
    table = spark.createDataFrame(rows, "id string, x array<double>")
    collected = lambda df: sorted((r["id"], *r["x"], *r["shuffled"]) for r in df.collect())
    got = collected(with_shuffled_values(table, ["id"], "x", 4, rows_per_group=per_group))
    assert Counter(r[:5] for r in got) == Counter((i, *x) for i, x in rows)
    for k in range(4):
        assert Counter(r[1 + k] for r in got) == Counter(r[5 + k] for r in got)
    if count == 500:
        assert sum(r[4] != r[8] for r in got) > 400
    assert got == collected(with_shuffled_values(table.repartition(5), ["id"], "x", 4, rows_per_group=per_group))
