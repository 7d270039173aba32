"""Loading fails on a missing column or a lossy type instead of producing NULLs."""

from __future__ import annotations

import os

import pytest

from storelens.plans import quality
from storelens.sources import SchemaMismatch, TABLE_NAMES, read_table, table_path
from tests.conftest import data_dir


def _copy_tables(spark, src, dst, change=None):
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(src, name))
        if change and name in change:
            df = change[name](df)
        df.write.parquet(table_path(dst, name))


def test_missing_column_fails(spark, scratch_dir):
    dst = os.path.join(scratch_dir, "tables")
    _copy_tables(spark, data_dir("sf0.001"), dst, {"stores": lambda df: df.drop("country")})
    with pytest.raises(SchemaMismatch):
        read_table(spark, dst, "stores")
    with pytest.raises(SchemaMismatch):
        quality.load_retail_tables(spark, dst, database="broken_missing")


def test_text_id_fails_and_narrow_integers_widen(spark, scratch_dir):
    dst = os.path.join(scratch_dir, "tables")
    _copy_tables(spark, data_dir("sf0.001"), dst, {
        "products": lambda df: df.withColumn("product_id", df.product_id.cast("string")),
        "sale_records": lambda df: df.withColumn("quantity", df.quantity.cast("short")),
    })
    with pytest.raises(SchemaMismatch):
        read_table(spark, dst, "products")
    sales = read_table(spark, dst, "sale_records")
    assert dict(sales.dtypes)["quantity"] == "int"


def test_load_report_counts_rows_and_keys(spark):
    got = {r.table_name: (r.row_count, r.distinct_keys)
           for r in quality.load_retail_tables(spark, data_dir("sf0.001")).collect()}
    assert set(got) == set(TABLE_NAMES)
    assert spark.table("retail.stores").count() == got["stores"][0]


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, app):
        self.master, self.applicationId = master, app


class _Session:
    """Stands in for a session whose settings are fixed, as a running one's are."""

    def __init__(self, values, master="local[2]", app="app-1"):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master, app)


def test_shared_folder_comes_from_the_session_setting():
    from storelens.sources.storage import output_path, shared_dir

    session = _Session({"spark.checkpoint.dir": "/shared/ckpt/"})
    assert shared_dir(session) == "/shared/ckpt"
    assert output_path(session, "job").startswith("/shared/ckpt/storelens/job/")
    assert output_path(session, "job", "/named/out/") == "/named/out"


def test_local_session_without_setting_keeps_one_folder():
    from storelens.sources.storage import shared_dir

    first = _Session({}, app="app-local-a")
    folder = shared_dir(first)
    assert os.path.isdir(folder) and shared_dir(first) == folder
    assert shared_dir(_Session({}, app="app-local-b")) != folder


def test_cluster_session_without_setting_is_an_error():
    from storelens.sources.storage import shared_dir

    with pytest.raises(RuntimeError):
        shared_dir(_Session({}, master="spark://cluster:7077"))
