"""Demand for newly launched products, forecast from earlier launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources import RetailTables, retail_tables

from .current import current_products, current_sales

#: Units by which a product's own start is drawn to the usual one of its category.
PRIOR_UNITS = 10


def launch_demand_forecast(spark: SparkSession, source: "str | RetailTables", months: int = 18) -> DataFrame:
    """Monthly units of each product still in its first ``months`` months, as sold or as forecast.

    Month 1 starts on the launch day.  The usual number of units in a month
    is the average over all products of the category that have completed that
    month by the latest sale date.  A new product's forecast is the usual number
    times its level: its units in completed months over the usual units in
    them, with ``PRIOR_UNITS`` added to both so that a few early sales do
    not decide.  ``units`` is NULL for months not completed, ``forecast_units``
    for months that no product of the category has completed.  Sales dated
    before the launch and products without a launch date are left out.
    """
    t = retail_tables(spark, source)
    sales = current_sales(t).where("product_id IS NOT NULL AND sale_date IS NOT NULL")
    today = t.sale_records.agg(F.max("sale_date").alias("today"))
    products = (current_products(t, "category_id", "launch_date").crossJoin(today).where("launch_date <= today")
                .withColumn("completed", F.floor(F.months_between(F.date_add("today", 1), "launch_date")).cast("int")))
    per_day = sales.groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units"))
    number = (F.floor(F.months_between("sale_date", "launch_date")) + 1).cast("int")
    sold = (per_day.join(products, "product_id").where("sale_date >= launch_date").groupBy("product_id", number.alias("month_number"))
            .agg(F.sum("units").alias("units")))
    grid = products.select("product_id", "category_id", "launch_date", "completed",
                           F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month_number"))
    known = (grid.join(sold, ["product_id", "month_number"], "left")
             .withColumn("units", F.when(F.col("month_number") <= F.col("completed"), F.coalesce("units", F.lit(0)))))
    usual = known.groupBy(F.col("category_id").alias("_category"), F.col("month_number").alias("_month")).agg(F.avg("units").alias("usual"))
    same = F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("month_number") == F.col("_month"))
    own = Window.partitionBy("product_id")  # ``months`` rows
    level = ((F.sum("units").over(own) + PRIOR_UNITS)
             / (F.sum(F.when(F.col("units").isNotNull(), F.col("usual"))).over(own) + PRIOR_UNITS))
    return (known.where(F.col("completed") < months).join(usual, same)
            .withColumn("level", F.coalesce(level, F.lit(1.0)))
            .select("product_id", "category_id", "launch_date", "month_number", "units",
                    F.when(F.col("units").isNull(), F.round(F.col("usual") * F.col("level"), 2)).alias("forecast_units")))
