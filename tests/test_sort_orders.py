"""Reports come back in their stated order: NULL last where values fall, first where they rise."""

from __future__ import annotations

import calendar

import pytest

from storelens.plans import claim_risk, products, revenue_drivers, stores, trends, warranty
from tests.conftest import data_dir


def _rising(value):
    return (value is not None, value)


def _falling(value):
    return (value is None, -value if value is not None else None)


MONTHS = {name: number for number, name in enumerate(calendar.month_name)} | {None: None}

ORDERS = [
    (stores.stores_per_country, lambda r: (_falling(r.total_stores), _rising(r.country))),
    (stores.units_by_store, lambda r: _falling(r.total_units_sold)),
    (stores.store_units_in_year, lambda r: _falling(r.total_sales)),
    (products.product_units_in_year, lambda r: _falling(r.total_sales)),
    (products.average_price_by_category, lambda r: _falling(r.avg_price)),
    (products.product_lifecycle_units, lambda r: (_rising(r.product_name), _falling(r.total_sales))),
    (trends.high_volume_months, lambda r: r.month),
    (trends.store_running_revenue, lambda r: (_rising(r.store_name), _rising(r.year), _rising(MONTHS[r.month]))),
    (warranty.stores_without_claims, lambda r: r.store_id),
    (warranty.claims_for_recent_launches, lambda r: _rising(r.product_name)),
    (warranty.claims_by_category, lambda r: _falling(r.warranty_claims)),
    (warranty.claim_rate_by_country, lambda r: _rising(r.country)),
    (warranty.claim_chance_per_purchase, lambda r: _rising(r.country)),
    (warranty.claims_by_price, lambda r: _rising(r.price_range)),
    (warranty.paid_repair_share_by_store, lambda r: _falling(r.percent_of_total_claims)),
    (revenue_drivers.store_trend_comparison, lambda r: _falling(r.trend_percent)),
    (claim_risk.paid_repair_share_ranking, lambda r: (_falling(r.expected_share), r.store_id)),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,place", [pytest.param(*o, id=o[0].__name__) for o in ORDERS])
def test_rows_are_sorted(spark, report, place, folder):
    rows = report(spark, data_dir(folder)).collect()
    places = [place(r) for r in rows]
    assert places == sorted(places)
