"""Streaming jobs equal their batch counterparts, including after a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskframe.operators import cleaning, extracts, reports, trends
from riskframe.plans.extracts import RISK_ALERTS_SQL
from riskframe.schema import RAW_COLUMNS
from riskframe.sources.tables import read_table
from riskframe.sources.versions import VersionedTable
from riskframe.streaming import jobs

from .sql_compare import compare, duck


def _land_in_waves(df, folder, waves=2):
    """Append ``df`` in waves; a per-row random split lets copies of a row arrive late."""
    marked = df.withColumn("_u", F.rand(7)).cache()
    for w in range(waves):
        part = marked.filter(F.floor(F.col("_u") * waves) == w).drop("_u")
        part.repartition(2).write.mode("append").parquet(folder)
        yield w


def test_daily_spend_stream_restarts_exactly(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "bank_raw")
    source, table, cp = (str(tmp_path / x) for x in ("in", "out", "cp"))
    for _ in _land_in_waves(raw, source):
        jobs.daily_spend_stream(spark, source, table, cp, max_files_per_trigger=1).awaitTermination()
    got = {r[0]: r[1] for r in VersionedTable(spark, table).read().collect()}
    want = {r[0]: r[1] for r in trends.daily_totals(raw).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_dedup_stream_emits_each_row_once(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "bank_raw")
    source, table, cp = (str(tmp_path / x) for x in ("in", "out", "cp"))
    for _ in _land_in_waves(raw, source):
        jobs.dedup_stream(spark, source, table, cp, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(table).select(*RAW_COLUMNS)
    want = cleaning.drop_duplicate_rows(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_quarantine_routes_every_row(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "bank_raw")
    source, good, bad, cp = (str(tmp_path / x) for x in ("in", "good", "bad", "cp"))
    for _ in _land_in_waves(raw, source):
        for q in jobs.quarantine_stream(spark, source, good, bad, cp, max_files_per_trigger=1):
            q.awaitTermination()
    accepted, quarantined = spark.read.parquet(good), spark.read.parquet(bad)
    assert accepted.count() + quarantined.count() == raw.count()
    assert accepted.filter(F.col("Income").isNull() | F.col("Credit_Score").isNull()).count() == 0
    assert quarantined.filter(F.col("Reason").isNull()).count() == 0
    assert os.path.isdir(os.path.join(good, "_spark_metadata"))


def test_branch_report_stream_equals_batch(spark, small_dir, tmp_path):
    customers = read_table(spark, small_dir, "bank_customers")
    loans = read_table(spark, small_dir, "loans")
    source, table, cp = (str(tmp_path / x) for x in ("in", "out", "cp"))
    for _ in _land_in_waves(loans, source):
        jobs.branch_default_stream(spark, source, customers, table, cp, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, VersionedTable(spark, table).read().collect()), key=str)
    want = sorted(map(tuple, reports.branch_default_rates(customers, loans).collect()), key=str)
    assert got == want


def test_risk_alerts_equal_those_of_all_rows_at_once(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "bank_extracts")
    source, table, states, cp = (str(tmp_path / x) for x in ("in", "out", "states", "cp"))
    for wave in _land_in_waves(rows, source):
        jobs.risk_alert_stream(spark, source, table, states, cp, max_files_per_trigger=1).awaitTermination()
        if wave == 0:  # as after a stop before the batch was marked as done
            jobs.risk_alert_stream(spark, source, table, states, f"{cp}-again", max_files_per_trigger=1).awaitTermination()
    got = VersionedTable(spark, table).read()
    assert got.count() > 0
    assert not compare(got, duck(small_dir), RISK_ALERTS_SQL)
    assert extracts.risk_alerts(extracts.risk_states(rows)).exceptAll(got).count() == 0
