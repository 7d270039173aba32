"""The claim history after loads in any order, split and repeated, with claims made up for the test."""

import datetime as dt
import random

from storelens.plans import facts
from storelens.plans.claim_history import BUILD_CLAIM_STATUS_HISTORY_SQL, build_claim_status_history
from storelens.sources import RetailTables
from tests.conftest import data_dir, duckdb_rows, rows_match


def test_loads_in_any_order_give_one_history(spark, scratch_dir):
    draw = random.Random(1)
    rows = list(map(tuple, RetailTables(spark, data_dir("odd")).warranty_claims.collect()))
    again = [(i, d, s, r, t + dt.timedelta(days=draw.randint(-3, 3))) for i, d, s, r, t in draw.choices(rows, k=400)]
    far = [(5_000_001, None, 1, status, dt.datetime(2024, 1, day)) for day, status in ((1, "Pending"), (9, "Pending"), (5, "Replaced"))]
    rows += again + far
    whole = build_claim_status_history(spark, RetailTables.from_rows(spark, warranty_claims=rows))
    draw.shuffle(rows)
    for load in (rows[:300], rows[200:900], far[:2], rows[900:], rows[:50]):
        parts = build_claim_status_history(spark, RetailTables.from_rows(spark, warranty_claims=load), output=f"{scratch_dir}/history")
    got = sorted(map(str, parts.collect()))
    assert got == sorted(map(str, whole.collect()))
    assert [(r.version, r.repair_status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in parts.where("claim_id = 5000001").orderBy("version").collect()] == [
        (1, "Pending", 1, 5), (2, "Replaced", 5, 9), (3, "Pending", 9, None)]


def test_open_versions_are_the_latest_claims(spark):
    history = build_claim_status_history(spark, data_dir("odd")).where("valid_to is null").select("claim_id", "claim_date", "sale_id", "repair_status")
    latest = duckdb_rows(f"SELECT claim_id, claim_date, sale_id, repair_status FROM ({facts.MERGE_CLAIMS_LATEST_SQL})", data_dir("odd"))
    ok, why = rows_match([tuple(r) for r in history.collect()], latest)
    assert ok, why
    assert BUILD_CLAIM_STATUS_HISTORY_SQL
