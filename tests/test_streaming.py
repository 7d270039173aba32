"""Streams give the same final tables whatever the batching, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import shutil
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import merge
from storelens.operators.merge import VersionedTable
from storelens.sources import SCHEMAS, TABLE_NAMES, table_path
from storelens.sources.tables import SchemaMismatch, read_table
from storelens.streaming import jobs
from tests.conftest import data_dir, duckdb_rows, rows_match


def _split_loads(src: str, name: str, landing: str) -> list[str]:
    """Write one file per calendar month of ``loaded_at``, oldest first."""
    table = pq.read_table(table_path(src, name))
    months = pc.strftime(table["loaded_at"], format="%Y-%m")
    files = []
    for i, m in enumerate(sorted(set(months.to_pylist()))):
        part = table.filter(pc.equal(months, m))
        path = os.path.join(landing, f"load-{i:04d}.parquet")
        pq.write_table(part, path)
        stamp = time.time() - 10_000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


def _stage(files: list[str], landing: str, count: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for path in files[:count]:
        target = os.path.join(landing, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            stat = os.stat(path)
            os.utime(target, (stat.st_atime, stat.st_mtime))


CASES = [
    ("stream_ingest_sales", ["sale_records"]),
    ("stream_upsert_claims", ["warranty_claims"]),
    ("stream_daily_store_units", ["sale_records"]),
    ("stream_claims_by_status_month", ["warranty_claims"]),
    ("incremental_store_month_revenue", ["sale_records"]),
    ("stream_country_daily_claims", ["sale_records", "warranty_claims"]),
]


@pytest.mark.parametrize("name,inputs", CASES, ids=[c[0] for c in CASES])
def test_two_sittings_equal_one_pass(spark, scratch_dir, name, inputs):
    src = data_dir("odd")
    loads, landing, kwargs = {}, {}, {}
    for table in inputs:
        all_files = os.path.join(scratch_dir, f"all-{table}")
        os.makedirs(all_files)
        loads[table] = _split_loads(src, table, all_files)
        landing[table] = os.path.join(scratch_dir, f"landing-{table}")
        arg = "sales_input" if table == "sale_records" else "claims_input"
        kwargs[arg] = landing[table]
    fn = getattr(jobs, name)
    out = os.path.join(scratch_dir, "out")
    for table in inputs:
        _stage(loads[table], landing[table], len(loads[table]) // 2)
    fn(spark, src, output=out, files_per_batch=7, **kwargs)
    for table in inputs:
        _stage(loads[table], landing[table], len(loads[table]))
    result = fn(spark, src, output=out, files_per_batch=5, **kwargs)
    expected = duckdb_rows(getattr(jobs, f"{name.upper()}_SQL"), src)
    ok, why = rows_match([tuple(r) for r in result.collect()], expected)
    assert ok, why


def _sale(sale_id, day, store=1, product=1, quantity=1, loaded="2024-01-02 01:00:00"):
    return (sale_id, dt.date.fromisoformat(day), store, product, quantity, dt.datetime.fromisoformat(loaded))


def _load(spark, folder, number, *rows):
    """One more load file with sales made up for the test."""
    schema = SCHEMAS["sale_records"]
    table = spark.createDataFrame(list(rows), schema).toArrow()
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"load-{number}.parquet"))


def test_replay_after_a_partial_append_restores_every_row(spark, scratch_dir):
    batch = spark.read.parquet(table_path(data_dir("sf0.001"), "sale_records"))
    table = VersionedTable(os.path.join(scratch_dir, "sales"), SCHEMAS["sale_records"], "sale_id", jobs.SALE_TIES, "first")
    _, first = table.merge(batch.repartition(4), 1)
    whole = first.count()
    parts = glob.glob(os.path.join(scratch_dir, "sales", "batch_id=1", "*.parquet"))
    os.rename(parts[0], os.path.join(scratch_dir, "lost"))
    assert whole == batch.select("sale_id").distinct().count()
    assert table.merge(batch, 1)[1].count() == table.rows(spark).count() == whole
    assert table.merge(batch, 2)[1].count() == 0


def test_equal_load_times_in_different_batches(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    for number, quantity in enumerate((5, 3, 4)):
        _load(spark, landing, number, _sale(1, "2024-01-01", quantity=quantity))
        rows = jobs.stream_ingest_sales(spark, data_dir("sf0.001"), output=out, sales_input=landing).collect()
    assert [(r.sale_id, r.quantity) for r in rows] == [(1, 3)]


def test_future_dated_sale_drops_no_other(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _load(spark, landing, 0, _sale(1, "2034-05-01"))
    jobs.stream_daily_store_units(spark, data_dir("sf0.001"), output=out, sales_input=landing)
    _load(spark, landing, 1, _sale(2, "2024-01-01", quantity=2), _sale(3, "2023-12-01"))
    rows = jobs.stream_daily_store_units(spark, data_dir("sf0.001"), output=out, sales_input=landing).collect()
    assert {(str(r.sale_date), r.units) for r in rows} == {("2034-05-01", 1), ("2024-01-01", 2)}


def test_revenue_after_small_loads_and_a_late_product(spark, scratch_dir):
    tables, landing, out = (os.path.join(scratch_dir, x) for x in ("tables", "landing", "out"))
    os.makedirs(tables)
    for name in TABLE_NAMES:
        shutil.copyfile(table_path(data_dir("sf0.001"), name), table_path(tables, name))
    stored = pq.read_table(table_path(tables, "sale_records"))
    os.makedirs(landing)
    pq.write_table(stored, os.path.join(landing, "load-first.parquet"))
    new = 10 ** 9  # a product that the catalogue lacks until the last load
    jobs.incremental_store_month_revenue(spark, tables, output=out, sales_input=landing)
    for number in range(3):
        _load(spark, landing, number, _sale(10 ** 12 + number, "2024-01-01", store=7, product=new, quantity=2))
        before = jobs.incremental_store_month_revenue(spark, tables, output=out, sales_input=landing).where("store_id = 7").count()
        assert before == 0
    products = pq.read_table(table_path(tables, "products"))
    row = products.slice(0, 1).set_column(0, products.schema.field(0), pa.array([new], pa.int64()))
    row = row.set_column(4, products.schema.field(4), pa.array([decimal.Decimal("10.50")], products.schema.field(4).type))
    pq.write_table(pa.concat_tables([products, row]), table_path(tables, "products"))
    after = jobs.incremental_store_month_revenue(spark, tables, output=out, sales_input=landing).where("store_id = 7").collect()
    assert [(r.sale_year, r.sale_month, r.revenue, r.units) for r in after] == [(2024, 1, 63.0, 6)]


def test_replaced_file_without_a_column_is_refused(spark, scratch_dir):
    shutil.copyfile(table_path(data_dir("sf0.001"), "stores"), table_path(scratch_dir, "stores"))
    assert read_table(spark, scratch_dir, "stores").count()
    path = table_path(scratch_dir, "stores")
    pq.write_table(pq.read_table(path).drop_columns(["country"]), path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "stores")


def test_many_small_loads_are_read_from_a_snapshot(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(merge, "BATCHES_READ", 3)
    keys = T.StructType().add("store_id", "long")
    table = VersionedTable(f"{scratch_dir}/sales", SCHEMAS["sale_records"], "sale_id", jobs.SALE_TIES, "latest")
    rows = []
    for batch in range(1, 12):
        load = [_sale(n % 7, "2024-01-01", store=n % 2, quantity=n, loaded=f"2024-01-{1 + n * 5 % 17:02d}") for n in range(batch, batch + 3)]
        rows += load
        before, after = table.merge(spark.createDataFrame(load, SCHEMAS["sale_records"]), batch)
        merge.add_totals(before, after, f"{scratch_dir}/units", ["store_id"], ["quantity"], batch)
    best = {}
    for row in sorted(rows, key=lambda r: (r[5], [-x if isinstance(x, int) else 0 for x in r[2:5]])):
        best[row[0]] = row
    assert sorted(map(tuple, table.rows(spark).collect())) == sorted(best.values())
    units = {r.store_id: r.quantity for r in merge.read_totals(spark, f"{scratch_dir}/units", keys, ["quantity"]).collect()}
    assert units == {s: sum(r[4] for r in best.values() if r[2] == s) for s in (0, 1)}
    files = table.rows(spark).inputFiles()
    assert len({f.split("batch_id=")[1].split("/")[0] for f in merge.read_log(spark, table.path, table.schema).where("batch_id > 8").select(F.input_file_name()).distinct()
                .toPandas().iloc[:, 0] if "batch_id=" in f}) <= 4 and any("_compacted" in f for f in files)


def test_a_complete_first_load_is_read_as_stored(spark, scratch_dir, capsys):
    table = VersionedTable(f"{scratch_dir}/sales", SCHEMAS["sale_records"], "sale_id", jobs.SALE_TIES, "first")
    load = [_sale(n, "2024-01-01", store=1, quantity=1, loaded="2024-01-02") for n in (1, 2, 2, 3)]
    for _ in range(2):  # the second time as after a stop
        before, after = table.merge(spark.createDataFrame(load, SCHEMAS["sale_records"]), 0)
        assert before.count() == 0 and after.count() == 3
    assert merge.read_log(spark, table.path, table.schema).count() == 3
    table.rows(spark).explain()
    assert "Exchange" not in capsys.readouterr().out
    table.merge(spark.createDataFrame([_sale(3, "2024-01-01", store=2, quantity=1, loaded="2024-01-01")], SCHEMAS["sale_records"]), 1)
    assert sorted((r.sale_id, r.store_id) for r in table.rows(spark).collect()) == [(1, 1), (2, 1), (3, 2)]


def test_an_empty_first_load_leaves_an_empty_table(spark, scratch_dir):
    table = VersionedTable(f"{scratch_dir}/sales", SCHEMAS["sale_records"], "sale_id", jobs.SALE_TIES, "first")
    before, after = table.merge(spark.createDataFrame([], SCHEMAS["sale_records"]), 0)
    assert before.count() == after.count() == table.rows(spark).count() == 0
