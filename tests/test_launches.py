"""The launch forecast on histories made up for the test."""

import datetime as dt
from decimal import Decimal

from storelens.plans.launches import launch_demand_forecast
from storelens.sources import RetailTables


def test_new_product_follows_earlier_launches_at_its_own_level(spark):
    loaded = dt.datetime(2024, 7, 1)
    sales = [(n, dt.date(2023, n, 5), 1, 1, units, loaded) for n, units in ((1, 90), (2, 40), (3, 20))]
    # The new product sells twice as much in its only completed month.
    sales += [(10, dt.date(2024, 5, 1), 1, 2, 190, loaded), (11, dt.date(2024, 6, 15), 1, 2, 7, loaded)]
    t = RetailTables.from_rows(
        spark, sale_records=sales,
        products=[(1, "old", "c", dt.date(2023, 1, 1), Decimal(5)), (2, "new", "c", dt.date(2024, 5, 1), Decimal(5)),
                  (3, "undated", "c", None, Decimal(5))])
    rows = {r.month_number: r for r in launch_demand_forecast(spark, t, months=3).collect()}
    assert {r.product_id for r in rows.values()} == {2} and sorted(rows) == [1, 2, 3]
    level = (190 + 10) / ((90 + 190) / 2 + 10)
    assert (rows[1].units, rows[1].forecast_units) == (190, None)
    assert (rows[2].units, rows[2].forecast_units) == (None, round(40 * level, 2))
    assert rows[3].forecast_units == round(20 * level, 2)
