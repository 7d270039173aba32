"""Reports over bucketed facts: the same rows, without shuffling sales or claims to join them."""

import re

import pytest

from storelens.plans import warranty
from storelens.sources import RetailTables
from storelens.sources.buckets import bucketed_tables, build_bucketed_facts
from tests.conftest import data_dir, rows_match

REPORTS = [warranty.claims_within_days, warranty.claims_for_recent_launches, warranty.claims_by_category, warranty.claim_rate_by_country,
           warranty.claims_by_price, warranty.paid_repair_share_by_store]


@pytest.fixture(scope="module")
def bucketed(spark):
    bucketed_tables(spark, data_dir("odd"), "made_twice", buckets=3)
    return bucketed_tables(spark, data_dir("odd"), "made_twice", buckets=6)


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_shuffle_by_sale(spark, bucketed, report):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = report(spark, bucketed)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\([^)]*sale_id", plan) and "Bucketed: true" in plan
        plain = report(spark, RetailTables(spark, data_dir("odd")))
        assert "sale_id" in " ".join(re.findall(r"hashpartitioning\([^)]*", plain._jdf.queryExecution().executedPlan().toString()))
        ok, why = rows_match([tuple(r) for r in result.collect()], [tuple(r) for r in plain.collect()])
        assert ok, why
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_no_row_is_lost(spark):
    rows = {r.table_name: r.row_count for r in build_bucketed_facts(spark, data_dir("odd")).collect()}
    assert rows == {name: RetailTables(spark, data_dir("odd")).row_count(name) for name in ("sale_records", "warranty_claims")}
