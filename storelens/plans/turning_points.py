"""When a store's share of the chain's revenue changed for good.

Each store's monthly shares are cut into periods so that the shares stay close
to their period's mean, with a price on every further period.  Dynamic
programming over the few dozen months of one store finds the best cuts; the
stores are independent, so Spark spreads them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from storelens.sources import RetailTables, retail_tables

from .current import current_products, current_sales


def best_cuts(shares: list[float], least: int) -> list[int]:
    """Where periods start, and the number of months at the end.

    Periods have at least ``least`` months.  They minimise the squared
    deviations from the periods' means plus a price per period: the mean squared
    difference of neighbouring months times the logarithm of their number.
    Equal costs go to fewer periods.  Fewer months than ``least`` are one period.
    """
    n = len(shares)
    x = np.asarray(shares) - np.mean(shares)
    price = float(np.mean(np.diff(x) ** 2)) * math.log(n) if n > 1 else 0.0
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))

    def spread(a: int, b: int) -> float:
        return max(0.0, float(squares[b] - squares[a] - (sums[b] - sums[a]) ** 2 / (b - a)))

    # best[k][end]: cost and last start of k periods that cover the months before ``end``.
    best = [{0: (0.0, 0)}]
    while len(best) <= max(1, n // least):
        best.append({end: min((cost + spread(start, end) + price, start) for start, (cost, _) in best[-1].items() if start <= end - least or start == 0 and end == n)
                     for end in range(min(least, n), n + 1) if any(start <= end - least or start == 0 and end == n for start in best[-1])})
    lowest = min(row[n][0] for row in best[1:] if n in row)
    rounding = 1e-9 * float(squares[-1])
    periods = next(k for k, row in enumerate(best) if k and n in row and row[n][0] <= lowest + rounding)
    cuts = [n]
    for k in range(periods, 0, -1):
        cuts.append(best[k][cuts[-1]][1])
    return cuts[::-1]


def store_turning_points(spark: SparkSession, source: "str | RetailTables", last_month: str = "2024-12", months: int = 48, min_months: int = 6) -> DataFrame:
    """Periods of steady revenue share of every store with sales in the ``months`` up to ``last_month``.

    ``mean_share`` is in percent of all stores' revenue and ``change`` its
    difference to the period before.  Months without revenue count as 0, and so
    do sales without price or quantity; sales without a store are left out.
    """
    t = retail_tables(spark, source)
    year, month = map(int, last_month.split("-"))
    at = (F.year("sale_date") - year) * 12 + F.month("sale_date") - month + months - 1
    sold = (current_sales(t).withColumn("at", at).where(F.col("at").between(0, months - 1) & F.col("store_id").isNotNull())
            .groupBy("store_id", "product_id", "at").agg(F.sum("quantity").alias("units")))
    revenue = (sold.join(current_products(t, "price"), "product_id", "left").groupBy("store_id", "at")
               .agg(F.sum(F.coalesce(F.col("units") * F.col("price"), F.lit(0))).alias("revenue")))
    whole = revenue.groupBy("at").agg(F.sum("revenue").cast("double").alias("whole"))  # a row per month
    share = F.when(F.col("whole") != 0, F.col("revenue").cast("double") * 100 / F.col("whole")).otherwise(0.0)
    known = revenue.join(F.broadcast(whole), "at").groupBy("store_id").agg(F.map_from_entries(F.collect_list(F.struct("at", share))).alias("known"))
    every = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.coalesce(F.col("known")[i], F.lit(0.0)))

    @F.arrow_udf(ArrayType(IntegerType()))
    def cuts(shares: pa.Array) -> pa.Array:
        return pa.array([best_cuts(s, min_months) for s in shares.to_pylist()], pa.list_(pa.int32()))

    cut = known.select("store_id", every.alias("shares")).withColumn("cuts", cuts("shares"))
    periods = cut.select("store_id", "shares", "cuts", F.posexplode(F.slice("cuts", 2, F.size("cuts") - 1)).alias("number", "end"))
    start = F.element_at("cuts", F.col("number") + 1)
    name = lambda i: F.date_format(F.add_months(F.lit(f"{last_month}-01").cast("date"), i - months + 1), "yyyy-MM")
    mean = F.aggregate(F.slice("shares", start + 1, F.col("end") - start), F.lit(0.0), lambda total, s: total + s) / (F.col("end") - start)
    before = F.lag("mean_share").over(Window.partitionBy("store_id").orderBy("period"))
    return (periods.select("store_id", (F.col("number") + 1).alias("period"), name(start).alias("from_month"), name(F.col("end") - 1).alias("to_month"), mean.alias("mean_share"))
            .withColumn("change", F.col("mean_share") - before))
