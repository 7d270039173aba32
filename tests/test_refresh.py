"""The daily refresh writes every report completely and resumes after a stop."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storelens.plans import refresh, stores, trends
from storelens.sources import TABLE_NAMES, table_path
from tests.conftest import data_dir


def _folder(spark, out, name):
    """Where the newest complete rows of a report are."""
    rows = spark.read.parquet(f"{out}/_manifest").where(F.col("report_name") == name)
    return rows.orderBy(F.desc("finished_at")).first().folder


def test_folders_hold_the_report_rows(spark, scratch_dir):
    src = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "refresh")
    listed = {r.report_name: r.row_count
              for r in refresh.daily_report_refresh(spark, src, output=out).collect()}
    assert set(listed) == set(refresh.REPORT_NAMES)
    written = spark.read.parquet(_folder(spark, out, "store_yearly_growth"))
    direct = trends.store_yearly_growth(spark, src)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    assert listed["store_yearly_growth"] == direct.count()


def test_restart_finishes_missing_reports_only(spark, scratch_dir, monkeypatch):
    src = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "refresh")
    original = refresh._reports

    def failing(as_of):
        reports = original(as_of)

        def stop(*_):
            raise RuntimeError("stopped for the test")

        return reports[:4] + [(reports[4][0], stop)] + reports[5:]

    monkeypatch.setattr(refresh, "_reports", failing)
    with pytest.raises(RuntimeError):
        refresh.daily_report_refresh(spark, src, output=out)
    first = spark.read.parquet(f"{out}/_manifest").collect()
    assert len(first) == 4
    monkeypatch.setattr(refresh, "_reports", original)
    result = refresh.daily_report_refresh(spark, src, output=out)
    manifest = spark.read.parquet(f"{out}/_manifest")
    assert manifest.count() == len(refresh.REPORT_NAMES)
    kept = {r.report_name: r.finished_at for r in first}
    again = {r.report_name: r.finished_at
             for r in manifest.where(F.col("report_name").isin(list(kept))).collect()}
    assert again == kept
    counts = {r.report_name: r.row_count for r in result.collect()}
    assert counts["units_by_store"] == stores.units_by_store(spark, src).count()


def test_new_refresh_replaces_what_changed(spark, scratch_dir, monkeypatch):
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    for name in TABLE_NAMES:
        shutil.copyfile(table_path(data_dir("sf0.001"), name), table_path(tables, name))
    out = os.path.join(scratch_dir, "refresh")
    monkeypatch.setattr(refresh, "_reports", lambda as_of: [("stores_per_country", stores.stores_per_country)])
    monkeypatch.setattr(refresh, "REPORT_NAMES", ("stores_per_country",))
    refresh.daily_report_refresh(spark, tables, output=out)
    known = pq.read_table(os.path.join(tables, "stores.parquet"))
    pq.write_table(known.slice(0, 1), os.path.join(tables, "stores.parquet"))
    later = refresh.daily_report_refresh(spark, tables, output=out, as_of=refresh.DEFAULT_AS_OF).collect()
    assert [r.row_count for r in later] == [1]
    assert spark.read.parquet(_folder(spark, out, "stores_per_country")).columns == stores.stores_per_country(spark, tables).columns
