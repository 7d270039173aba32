"""Hand-made rows that pin the subtle semantics of the reports.

The rows are made up for the test: five stores (two sharing a name, one
without sales), three categories (one empty), five products (one launched on
a month's last day, one never sold), nine sales and six claims (one on day
180, one on day 181, one dated before its sale, one for a sale that does not
exist).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storelens.plans import products, quality, stores, trends, warranty
from storelens.sources import RetailTables

D = dt.date
LOADED = dt.datetime(2025, 1, 1, 2, 0)


@pytest.fixture(scope="module")
def t(spark):
    return RetailTables.from_rows(
        spark,
        stores=[(1, "North", "USA"), (2, "South", "USA"), (3, "Twin", "UK"),
                (4, "Twin", "France"), (5, "Idle", "Japan")],
        categories=[("c1", "Phone"), ("c2", "Audio"), ("c3", "Empty")],
        products=[(10, "Alpha", "c1", D(2022, 8, 31), Decimal("1000")),
                  (11, "Beta", "c1", D(2023, 1, 15), Decimal("1001")),
                  (12, "Gamma", "c2", D(2019, 6, 1), Decimal("499")),
                  (13, "Delta", "c2", D(2022, 3, 1), Decimal("500")),
                  (14, "Unsold", "c2", D(2023, 5, 1), Decimal("100"))],
        sale_records=[(1, D(2020, 1, 6), 1, 12, 2, LOADED), (2, D(2022, 8, 30), 1, 10, 1, LOADED),
                      (3, D(2023, 2, 28), 1, 10, 1, LOADED), (4, D(2023, 3, 1), 2, 10, 3, LOADED),
                      (5, D(2023, 12, 31), 2, 11, 3, LOADED), (6, D(2023, 12, 1), 3, 13, 4, LOADED),
                      (7, D(2024, 1, 1), 4, 13, 6, LOADED), (8, D(2023, 12, 2), 3, 12, 4, LOADED),
                      (9, D(2024, 2, 29), 2, 10, 2, LOADED)],
        warranty_claims=[(1, D(2020, 7, 4), 1, "Warranty Void", LOADED),
                         (2, D(2020, 7, 5), 1, None, LOADED),
                         (3, D(2023, 2, 20), 3, "Paid Repaired", LOADED),
                         (4, D(2024, 2, 1), 5, "Replaced", LOADED),
                         (5, D(2024, 3, 1), 5, "Replaced", LOADED),
                         (6, D(2024, 4, 1), 99, "Warranty Void", LOADED)])


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_units_and_months(spark, t):
    assert rows(stores.units_by_store(spark, t), "store_id", "total_units_sold") == [
        (1, 4), (2, 8), (3, 8), (4, 6)]
    assert trends.units_in_month(spark, t).first().total_sales == 11
    assert trends.sale_count_in_month(spark, t).first().sale_count == 3
    assert rows(stores.store_units_in_year(spark, t), "store_id", "total_sales") == [
        (1, 1), (2, 6), (3, 8)]
    assert rows(stores.top_store_in_year(spark, t), "store_id") == [(3,)]
    assert rows(products.product_units_in_year(spark, t), "product_id", "total_sales") == [
        (10, 4), (11, 3), (12, 4), (13, 4)]
    assert products.distinct_products_sold(spark, t).first().product_count == 4
    months = trends.high_volume_months(spark, t, min_units=1).collect()
    assert [(r.month, r.total_sales) for r in months] == [
        ("02-2024", 2), ("03-2023", 3), ("12-2023", 3)]


def test_claims_without_stores_and_shares(spark, t):
    assert rows(warranty.stores_without_claims(spark, t), "store_id") == [(3,), (4,), (5,)]
    assert warranty.claim_free_store_count(spark, t).first().store_count == 3
    assert warranty.claim_status_share(spark, t).first().percentage == 33.3333
    assert rows(warranty.claims_by_status(spark, t, year=2020),
                "repair_status", "warranty_claims") == [
        ("Warranty Void", 1), ("total_claims", 1), ("total_claims", 2)]
    assert warranty.claims_within_days(spark, t).first().warranty_claims == 4
    assert rows(products.average_price_by_category(spark, t), "category_name", "avg_price") == [
        ("Audio", 366.33), ("Phone", 1000.5)]


def test_weekdays_with_ties(spark, t):
    assert rows(stores.best_weekday_by_store(spark, t), "store_id", "best_selling_day",
                "total_sales") == [
        (1, "Monday", 2), (1, "Tuesday", 2), (2, "Sunday", 3), (2, "Wednesday", 3),
        (3, "Friday", 4), (3, "Saturday", 4), (4, "Monday", 6)]


def test_claims_multiply_units(spark, t):
    assert rows(warranty.claims_for_recent_launches(spark, t), "product_name",
                "warranty_claims", "total_sales") == [("Alpha", 1, 7), ("Beta", 2, 6)]
    assert rows(warranty.claim_rate_by_country(spark, t), "country", "total_sales",
                "warranty_claims", "percentage_chance") == [
        ("France", 6, 0, "No Claim Chance"), ("UK", 8, 0, "No Claim Chance"),
        ("USA", 17, 5, "29.41")]
    assert rows(warranty.claims_by_category(spark, t), "category_name", "warranty_claims") == [
        ("Phone", 3)]


def test_growth_over_store_names(spark, t):
    got = rows(trends.store_yearly_growth(spark, t), "store_id", "year", "current_year_sales",
               "previous_year_sales", "growth_rate", "status")
    assert got == [(1, 2022, "1,000", "998", 0.2, "GROWTH"),
                   (1, 2023, "1,000", "1,000", 0.0, "DECLINE"),
                   (2, 2024, "2,000", "6,003", -66.68, "DECLINE"),
                   (4, 2024, "3,000", "3,996", -24.92, "DECLINE")]
    assert rows(trends.growth_status_share(spark, t), "status", "stores", "total_stores",
                "percentage_share") == [("DECLINE", 3, 4, 75.0), ("GROWTH", 1, 4, 25.0)]


def test_price_bands_and_correlation(spark, t):
    midnight = dt.datetime(2025, 7, 4)
    assert rows(warranty.claims_by_price(spark, t, as_of=midnight), "product_range",
                "price_range", "total_warranty_claims") == [
        ("HIGH RANGE PRODUCT", 1001.0, 2), ("LOW RANGE PRODUCT", 499.0, 2),
        ("MID RANGE PRODUCT", 1000.0, 1)]
    noon = dt.datetime(2025, 7, 4, 12)
    low = [r for r in warranty.claims_by_price(spark, t, as_of=noon).collect()
           if r.product_range == "LOW RANGE PRODUCT"]
    assert low[0].total_warranty_claims == 1
    corr = {r.product_range: (r.price_points, r.correlation)
            for r in warranty.price_claim_correlation(spark, t, as_of=midnight).collect()}
    assert corr["ALL"] == (3, -0.4985)
    assert all(v == (1, None) for k, v in corr.items() if k != "ALL")


def test_paid_repairs(spark, t):
    assert rows(warranty.paid_repair_share_by_store(spark, t), "store_id", "total_claims",
                "total_paid_repaired", "percent_of_total_claims") == [(1, 2, 1, 50.0)]


def test_running_revenue_never_resets(spark, t):
    got = trends.store_running_revenue(spark, t).collect()
    by_store = {}
    for r in got:
        by_store.setdefault(r.store_id, []).append(r.running_total)
    assert by_store[1] == ["998", "1,998", "2,998"]
    assert by_store[2] == ["3,000", "6,003", "8,003"]
    assert by_store[3] == ["3,996"] and by_store[4] == ["3,000"]
    assert [r.month for r in got if r.store_id == 1] == ["January", "August", "February"]


def test_lifecycle_edges_from_month_end(spark, t):
    assert rows(products.product_lifecycle_units(spark, t), "product_name",
                "launch_sale_interval", "total_sales") == [
        ("Alpha", "0-6 months", 1), ("Alpha", "12-18 months", 2), ("Alpha", "18+ months", 1),
        ("Alpha", "6-12 months", 3), ("Beta", "6-12 months", 3), ("Delta", "18+ months", 10),
        ("Gamma", "18+ months", 4), ("Gamma", "6-12 months", 2)]


def test_revenue_tiles_and_pareto(spark, t):
    got = products.revenue_by_product_quantile(spark, t).collect()
    assert [(r.sales_percentile, r.product_count, r.sales_by_group, r.percentage_contribution)
            for r in got] == [(1, 1, 7000.0, "38.90%"), (2, 1, 5000.0, "27.78%"),
                              (3, 1, 3003.0, "16.69%"), (4, 1, 2994.0, "16.64%")]
    assert {r.grand_total_sales for r in got} == {17997.0}
    check = products.pareto_check(spark, t).first()
    assert (check.top_share, check.meets_threshold) == (38.9, False)


def test_profiles(spark, t):
    missing = quality.missing_value_check(spark, t).collect()
    assert len(missing) == 14 and all(r.passed for r in missing)
    profile = {(r.table_name, r.column_name): r for r in quality.null_profile(spark, t).collect()}
    assert len(profile) == 21
    status = profile[("warranty_claims", "repair_status")]
    assert (status.row_count, status.null_count, status.null_percentage) == (6, 1, 16.67)
    assert sum(r.null_count for r in profile.values()) == 1


def test_empty_claims(spark, t):
    empty = RetailTables.from_frames(
        spark, categories=t.categories, stores=t.stores, products=t.products,
        sale_records=t.sale_records, warranty_claims=t.warranty_claims.limit(0))
    assert warranty.stores_without_claims(spark, empty).count() == 5
    assert warranty.claim_status_share(spark, empty).first().percentage is None
    assert warranty.claims_by_status(spark, empty).count() == 0
    assert warranty.claims_within_days(spark, empty).first().warranty_claims == 0


def test_lifecycle_edges(spark, t):
    found = products.product_lifecycle_units(spark, t, edges=(1, 6)).where("product_name = 'Alpha'")
    assert rows(found, "launch_sale_interval", "total_sales") == [("1-6 months", 1), ("6+ months", 6)]
    with pytest.raises(ValueError):
        products.product_lifecycle_units(spark, t, edges=(6, 6))
