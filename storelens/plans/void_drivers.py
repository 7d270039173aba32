"""What makes a warranty claim end up void, each cause with the others held equal.

A logistic model gives every attribute value its own effect.  Claims with equal
attributes are counted together first, so each Newton step is one small
aggregation over these counts, whatever the number of claims.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators import dimension, dimension_survivors, left_join_spreading_nulls
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import ensure_checkpoint_dir

from .current import current_claims, current_products, current_sales

ATTRIBUTES = ("country", "category_id", "price_range", "claim_age", "claim_order")


def fit_effects(cells: DataFrame, size: int, rounding: float = 1e-12, steps: int = 100) -> np.ndarray:
    """Constant and effects that minimise the log-loss plus half the squared effects.

    ``cells`` has ``on``, the numbers of the effects of a cell, with 0 for the
    constant, and its ``claims`` and ``void_claims``.  Steps that don't improve
    the loss are halved.
    """
    weights, trial, best, length = np.zeros(size), np.zeros(size), math.inf, 1.0
    step = np.zeros(size)
    for _ in range(steps):
        effect = F.aggregate(F.transform("on", lambda i: F.get(F.lit(trial.tolist()), i)), F.lit(0.0), lambda a, b: a + b)
        # log(1 + exp(x)) without overflow
        loss = F.greatest("x", F.lit(0.0)) + F.log1p(F.exp(-F.abs("x")))
        scored = cells.withColumn("x", effect).withColumn("p", 1 / (1 + F.exp(-F.col("x"))))
        values = scored.select("on", F.inline(F.array(F.struct(F.lit(-1).alias("j"), (F.col("claims") * F.col("p") - F.col("void_claims")).alias("value")),
                                                      F.struct(F.lit(-2).alias("j"), (F.col("claims") * loss - F.col("void_claims") * F.col("x")).alias("value")))))
        curves = scored.select("on", F.explode("on").alias("j"), (F.col("claims") * F.col("p") * (1 - F.col("p"))).alias("value"))
        sums = values.unionByName(curves).select(F.explode("on").alias("i"), "j", "value").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
        gradient, curve = np.zeros(size), np.zeros((size, size))
        total = 0.0
        for i, j, value in sums:  # at most the square of the number of attribute values
            if j >= 0:
                curve[i, j] = value
            elif j == -1:
                gradient[i] = value
            elif i == 0:
                total = value
        total += trial[1:] @ trial[1:] / 2
        if total > best + rounding * abs(best):
            length /= 2
            trial = weights + length * step
            continue
        weights, best, length = trial, total, 1.0
        gradient[1:] += weights[1:]
        curve[np.arange(1, size), np.arange(1, size)] += 1
        step = -np.linalg.solve(curve, gradient)
        if np.abs(step).max() < rounding * 100:
            break
        trial = weights + step
    return weights


def void_claim_drivers(spark: SparkSession, source: "str | RetailTables", low: int = 500, high: int = 1000, days: int = 180) -> DataFrame:
    """Claims, void claims and ``odds_ratio`` of every value of five attributes; missing data is a value of its own.

    Claims, sales, stores and products count once per id.  An odds ratio above
    1 means that the value makes a void claim likelier.  It is 1 throughout if all
    or no claims are void.
    """
    t = retail_tables(spark, source)
    ensure_checkpoint_dir(spark)
    stores = dimension(t, "stores", dimension_survivors(t.stores, "store_id").select("store_id", "country"))
    sales = current_sales(t).select("sale_id", "sale_date", "store_id", "product_id")
    # Claims without a sale stay apart, so that they don't meet in one window.
    same_sale = Window.partitionBy("sale_id", F.when(F.col("sale_id").isNull(), F.col("claim_id"))).orderBy(F.asc_nulls_last("claim_date"), "claim_id")
    claims = current_claims(t).withColumn("claim_order", F.when(F.col("sale_id").isNull(), None).when(F.row_number().over(same_sale) == 1, "first").otherwise("repeat"))
    known = (left_join_spreading_nulls(claims, sales, "sale_id").join(stores, "store_id", "left")
             .join(current_products(t, "category_id", "price"), "product_id", "left"))
    price_range = (F.when(F.col("price") < low, "LOW RANGE PRODUCT").when(F.col("price") <= high, "MID RANGE PRODUCT")
                   .when(F.col("price") > high, "HIGH RANGE PRODUCT"))
    age = F.datediff("claim_date", "sale_date")
    cells = (known.select("country", "category_id", price_range.alias("price_range"), F.when(age <= days, f"within {days} days").when(age > days, "later").alias("claim_age"),
                          "claim_order", (F.col("repair_status") == "Warranty Void").alias("void"))
             .groupBy(*ATTRIBUTES).agg(F.count("*").alias("claims"), F.count_if("void").alias("void_claims"))).checkpoint()
    values = reduce(DataFrame.unionByName, (
        cells.groupBy(F.col(a).alias("value")).agg(F.sum("claims").alias("claims"), F.sum("void_claims").alias("void_claims"))
        .select(F.lit(a).alias("attribute"), "value", "claims", "void_claims") for a in ATTRIBUTES)).collect()  # countries, categories and a few more
    numbers = {(v.attribute, v.value): i for i, v in enumerate(values, 1)}
    void = sum(v.void_claims for v in values)
    effects = np.zeros(len(values) + 1)
    if 0 < void < sum(v.claims for v in values):
        listed = spark.createDataFrame([(a, v, i) for (a, v), i in numbers.items()], "attribute string, value string, number int")
        numbered = cells
        for a in ATTRIBUTES:
            own = F.broadcast(listed.where(F.col("attribute") == a).select(F.col("value").alias("_value"), F.col("number").alias(f"_{a}")))
            numbered = numbered.join(own, F.col(a).eqNullSafe(F.col("_value"))).drop("_value")
        effects = fit_effects(numbered.select(F.array(F.lit(0), *(f"_{a}" for a in ATTRIBUTES)).alias("on"), "claims", "void_claims").checkpoint(), len(effects))
    rows = [(v.attribute, v.value, v.claims, v.void_claims, math.exp(effects[i])) for i, v in enumerate(values, 1)]
    return spark.createDataFrame(rows, "attribute string, value string, claims long, void_claims long, odds_ratio double")
