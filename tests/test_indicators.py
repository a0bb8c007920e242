"""Indicators: one sort and narrow rows for any number of them, and series that span many batches."""

import datetime as dt

from tidemark.operators.indicators import INDICATOR_COLUMNS, add_all_indicators

DAY = dt.date(2024, 1, 1)


def bars(spark, series: int, days: int):
    rows = [("c", f"i{s}", "m", DAY + dt.timedelta(d), 10.0 + (d * 7 + s) % 5) for s in range(series) for d in range(days)]
    return spark.createDataFrame(rows, "category string, item_name string, marketplace_provider string, date date, spot_price double")


def test_rows_are_sorted_once(spark):
    plan = add_all_indicators(bars(spark, 2, 30))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange") == 1


def test_batches_do_not_matter(spark):
    df = bars(spark, 3, 400)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    found = []
    for size in ("10000", "7"):
        spark.conf.set(key, size)
        found.append([tuple(r) for r in add_all_indicators(df).orderBy("item_name", "date").select(*INDICATOR_COLUMNS).collect()])
    spark.conf.unset(key)
    assert found[0] == found[1] and len(found[0]) == 1200
    assert found[0][18][11] is None and found[0][19][11] is not None
