"""The daily refresh: run every report with its defaults and write each to its folder.

Every call writes into a folder of its own, ``<output>/<time>/<report>``, and
appends a row to ``<output>/_manifest`` when a report is complete: its name,
row count and folder, the ``as_of`` used and the refresh it belongs to.  A call
after a stop takes up the unfinished refresh and writes only the missing
reports; a call after a complete one starts anew.  Folders of earlier
refreshes stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import products, stores, trends, warranty
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import output_path

DEFAULT_AS_OF = dt.datetime(2024, 12, 31, 12, 0, 0)
MANIFEST_SCHEMA = ("report_name string, row_count bigint, folder string, as_of string, refresh string, "
                   "finished_at timestamp")


def _reports(as_of: dt.datetime):
    """Every report of the refresh, in run order, with its default parameters."""
    return [
        ("stores_per_country", stores.stores_per_country),
        ("units_by_store", stores.units_by_store),
        ("units_in_month", trends.units_in_month),
        ("stores_without_claims", warranty.stores_without_claims),
        ("claim_status_share", warranty.claim_status_share),
        ("store_units_in_year", stores.store_units_in_year),
        ("product_units_in_year", products.product_units_in_year),
        ("average_price_by_category", products.average_price_by_category),
        ("claims_by_status", warranty.claims_by_status),
        ("best_weekday_by_store", stores.best_weekday_by_store),
        ("least_sold_product_by_country_year", products.least_sold_product_by_country_year),
        ("claims_within_days", warranty.claims_within_days),
        ("claims_for_recent_launches", warranty.claims_for_recent_launches),
        ("high_volume_months", trends.high_volume_months),
        ("claims_by_category", warranty.claims_by_category),
        ("claim_rate_by_country", warranty.claim_rate_by_country),
        ("store_yearly_growth", trends.store_yearly_growth),
        ("claims_by_price", lambda s, t: warranty.claims_by_price(s, t, as_of=as_of)),
        ("paid_repair_share_by_store", warranty.paid_repair_share_by_store),
        ("store_running_revenue", trends.store_running_revenue),
        ("product_lifecycle_units", products.product_lifecycle_units),
        ("revenue_by_product_quantile", products.revenue_by_product_quantile),
        ("growth_status_share", trends.growth_status_share),
        ("sale_count_in_month", trends.sale_count_in_month),
        ("claim_free_store_count", warranty.claim_free_store_count),
        ("top_store_in_year", stores.top_store_in_year),
        ("distinct_products_sold", products.distinct_products_sold),
        ("top_claim_category", warranty.top_claim_category),
        ("price_claim_correlation",
         lambda s, t: warranty.price_claim_correlation(s, t, as_of=as_of)),
        ("top_paid_repair_store", warranty.top_paid_repair_store),
        ("pareto_check", products.pareto_check),
    ]


REPORT_NAMES = tuple(name for name, _ in _reports(DEFAULT_AS_OF))


def _unfinished(spark: SparkSession, manifest: str, as_of: str) -> tuple[str, set[str]] | None:
    """The newest refresh for ``as_of`` and its complete reports, if some are missing."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).where(F.col("as_of") == as_of)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = rows.groupBy("refresh").agg(F.collect_set("report_name").alias("done")).orderBy(F.desc("refresh")).first()
    return (latest.refresh, set(latest.done)) if latest and len(latest.done) < len(REPORT_NAMES) else None


def daily_report_refresh(spark: SparkSession, source: "str | RetailTables",
                         output: str | None = None,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the 31 reports, write each to its own folder and list what was written.

    Returns one row per report with the number of rows written.
    """
    t = retail_tables(spark, source)
    out = output_path(spark, "daily_report_refresh", output)
    tag, reports = as_of.isoformat(sep=" "), _reports(as_of)
    now = f"{dt.datetime.now():%Y%m%dT%H%M%S.%f}"
    refresh, done = _unfinished(spark, f"{out}/_manifest", tag) or (now, set())
    for name, report in reports:
        if name not in done:
            folder = f"{out}/{now}/{name}"
            report(spark, t).write.parquet(folder)
            row = (name, spark.read.parquet(folder).count(), folder, tag, refresh, dt.datetime.now())
            spark.createDataFrame([row], MANIFEST_SCHEMA).write.mode("append").parquet(f"{out}/_manifest")
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out}/_manifest").where(F.col("refresh") == refresh)
            .select("report_name", "row_count"))


def _report_sql(name: str) -> str:
    for module in (products, stores, trends, warranty):
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    raise KeyError(name)


DAILY_REPORT_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({_report_sql(name)})"
    for name in REPORT_NAMES)
