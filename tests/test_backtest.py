"""Yearly backtests learn from earlier years only."""

from pyspark.sql import functions as F

from crashcast.functions import times
from crashcast.plans import backtest
from crashcast.sources.tables import read_table


def test_scores_do_not_depend_on_later_years(spark, sf0001):
    history = read_table(spark, sf0001, "accident_history")
    year = F.year(times.parse_time("start_time"))
    years = [r[0] for r in history.select(year).distinct().orderBy(year).collect() if r[0]][-3:]
    recent = history.where(year.isin(years))
    rows = backtest.backtest(recent)
    assert {(model, y) for model, y, *_ in rows} == {(m, y) for m in ("duration", "severity") for y in years[1:]}
    for _, _, train_rows, test_rows, *shares in rows:
        assert train_rows > 0 and test_rows > 0 and all(0 <= s <= 1 for s in shares)
    known_then = backtest.backtest(recent.where(year < years[2]))
    assert known_then == [r for r in rows if r[1] == years[1]]
    assert backtest.backtest(history.limit(0)) == []
