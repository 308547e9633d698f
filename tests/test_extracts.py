"""Dated extracts: any order, repetition and lateness of deliveries gives the table that a full build gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import extracts
from riskframe.plans.extracts import apply_delivery
from riskframe.schema import EXTRACTS_SCHEMA
from riskframe.sources.tables import read_table
from riskframe.sources.versions import VersionedTable

from .conftest import data_root

TRACKED = "Customer_ID string, Extract_Date string, Extract_ID long, Branch string, Card_Type string, Loan_Status string, Customer_Churn int"


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_deliveries_in_any_order_give_the_same_table(spark, scale, tmp_path):
    rows = read_table(spark, os.path.join(data_root(), scale), "bank_extracts")
    whole = as_rows(extracts.current_rows(rows))
    for turn, order in enumerate(([0, 1, 2], [2, 0, 2, 1, 0])):
        current, quarantine = (VersionedTable(spark, str(tmp_path / f"{name}{turn}")) for name in ("current", "undated"))
        for part in order:
            found = apply_delivery(current, quarantine, rows.filter(F.pmod(F.hash("Extract_ID"), F.lit(3)) == part))
        assert as_rows(found) == as_rows(current.read()) == whole
        assert as_rows(quarantine.read()) == as_rows(rows.filter("Extract_Date is null").distinct())


def test_latest_date_and_then_highest_id_is_current(spark):
    days = {5: dt.date(2026, 3, 31), 9: dt.date(2026, 2, 28), 7: dt.date(2026, 3, 31), 11: None}
    rows = [(i, day, "CUST_000001", *[None] * 21) for i, day in days.items()]
    assert [r["Extract_ID"] for r in extracts.current_rows(spark.createDataFrame(rows, EXTRACTS_SCHEMA)).collect()] == [7]


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    fails = F.udf(lambda i: 1 // (i - 4), "long")
    with pytest.raises(Exception, match="division|zero"):
        table.replace(spark.range(9).select(fails("id").alias("id")))
    assert VersionedTable(spark, table.path).read().count() == 3
    reader = table.read()
    table.replace(table.read().unionByName(spark.range(2)))
    assert reader.count() == 3 and table.read().count() == 5
    other = VersionedTable(spark, table.path)
    for n in (1, 2, 4):
        other.replace(spark.range(n))
    assert other.read().count() == 4 and reader.count() == 3  # versions of other writers stay


def test_periods_join_split_and_return(spark):
    # made up: a value that returns, nulls that stay equal, a correction of the same day
    gold, platinum = ("B1", "Gold", None, 0), ("B1", "Platinum", None, 0)
    rows = [("a", "2026-01-31", 1, *gold), ("a", "2026-02-28", 2, *gold), ("a", "2026-04-30", 4, *platinum), ("a", "2026-05-31", 6, *gold),
            ("a", "2026-05-31", 5, *platinum), ("a", None, 9, *platinum), ("b", "2026-01-31", 3, None, None, None, None)]
    frame = spark.createDataFrame(rows, TRACKED).withColumn("Extract_Date", F.col("Extract_Date").cast("date"))
    found = [(r["Customer_ID"], str(r["Valid_From"]), str(r["Valid_To"]), r["Card_Type"]) for r in extracts.validity_periods(extracts.tracked_states(frame)).collect()]
    assert sorted(found, key=str) == [
        ("a", "2026-01-31", "2026-04-30", "Gold"), ("a", "2026-04-30", "2026-05-31", "Platinum"), ("a", "2026-05-31", "None", "Gold"), ("b", "2026-01-31", "None", None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_rows_give_the_history_of_a_full_build(spark, scale):
    rows = read_table(spark, os.path.join(data_root(), scale), "bank_extracts")
    periods, states = (f.checkpoint() for f in (extracts.validity_periods(extracts.tracked_states(rows.limit(0))), extracts.tracked_states(rows.limit(0))))
    for part in (2, 0, 1):
        delivery = rows.filter(F.pmod(F.hash("Extract_ID"), F.lit(3)) == part)
        periods, states = (f.checkpoint() for f in extracts.refreshed_periods(periods, states, delivery))
    assert as_rows(periods) == as_rows(extracts.validity_periods(extracts.tracked_states(rows)))


def test_months_without_extracts_keep_the_segment(spark):
    # made up: one customer in January and April only, one who joins in February
    def row(i, day, who, score):
        values = {"Extract_ID": i, "Extract_Date": dt.date(2026, *day) if day else None, "Customer_ID": who, "Credit_Score": score, "Income": 1e5, "EMI": 0.0}
        return tuple(values.get(f.name) for f in EXTRACTS_SCHEMA.fields)

    rows = [row(1, (1, 31), "a", 800.0), row(2, (4, 30), "a", 500.0), row(3, (2, 28), "b", 700.0), row(4, None, "c", 700.0)]
    found = {(r["Month"].month, r["From_Segment"], r["To_Segment"]): (r["Customers"], r["Share_Pct"]) for r in extracts.risk_migration(spark.createDataFrame(rows, EXTRACTS_SCHEMA)).collect()}
    low, medium, high = "Low Risk", "Medium Risk", "High Risk"
    assert found == {(2, low, low): (1, 100.0), (3, low, low): (1, 100.0), (3, medium, medium): (1, 100.0), (4, low, high): (1, 100.0), (4, medium, medium): (1, 100.0)}
    empty = spark.createDataFrame([], EXTRACTS_SCHEMA)
    assert extracts.risk_migration(empty).count() == extracts.loan_vintages(empty).count() == 0


def test_forecast_takes_the_method_that_fitted_the_past(spark):
    # made up: one branch grows by 10 a month, one jumps up and down, one has a single month of customers who then leave
    def row(month, who, branch, spend, churned=0):
        values = {"Extract_ID": month, "Extract_Date": dt.date(2026, month, 15), "Customer_ID": who, "Branch": branch, "Avg_Monthly_Spend": spend, "Customer_Churn": churned}
        return tuple(values.get(f.name) for f in EXTRACTS_SCHEMA.fields)

    rows = [row(m, "a", "Grows", 10.0 * m) for m in range(1, 7)] + [row(m, "b", None, 100.0 * (m % 2)) for m in range(1, 7)]
    rows += [row(1, "c", "Left", 50.0), row(2, "c", "Left", 50.0, churned=1)]
    found = {(r["Branch"], r["Month"].month): (r["Method"], r["Forecast"]) for r in extracts.spend_forecast(spark.createDataFrame(rows, EXTRACTS_SCHEMA)).collect()}
    assert len(found) == 9 and {m for _, m in found} == {7, 8, 9}
    assert [found["Grows", m] for m in (7, 8, 9)] == [("Trend", pytest.approx(10.0 * m)) for m in (7, 8, 9)]
    assert found["Left", 9] == ("Last", 0.0) and found[None, 7][0] != "Last"
    single = extracts.spend_forecast(spark.createDataFrame(rows[:1], EXTRACTS_SCHEMA)).collect()
    assert [(r["Method"], r["Error"], r["Forecast"]) for r in single] == [("Last", None, 10.0)] * 3
    assert extracts.spend_forecast(spark.createDataFrame([], EXTRACTS_SCHEMA)).count() == 0
