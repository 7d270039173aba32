"""Warranty risk: how long sales stay free of claims, what is still to come, and which products stand out.

Sales and claims are reduced to counts per product before categories join, so
a popular product moves as a few rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import round_half_away
from storelens.operators import dimension, dimension_survivors, latest_per_key
from storelens.sources import RetailTables, retail_tables

from .current import CLAIM_TIES, CURRENT_ROWS, current_claims, current_products, current_sales
from .warranty import DEFAULT_AS_OF, _first_claim_day

AS_OF = dt.date(2024, 12, 31)


def _until(t: RetailTables, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Current sales and current claims dated up to ``as_of``."""
    return (current_sales(t).where(F.col("sale_date") <= F.lit(as_of)),
            current_claims(t).where(F.col("claim_date") <= F.lit(as_of)).where("sale_id IS NOT NULL"))


def claim_free_survival_by_category(spark: SparkSession, source: "str | RetailTables",
                                    as_of: dt.date = AS_OF) -> DataFrame:
    """Share of a category's sales still without a claim after a number of days.

    This is the Kaplan-Meier estimate: a recent sale counts among those at
    risk only for the days it has been observed.  A claim dated before its
    sale counts at day 0.
    """
    t = retail_tables(spark, source)
    sales, claims = _until(t, as_of)
    first = claims.groupBy("sale_id").agg(F.min("claim_date").alias("first_claim"))
    observed = F.greatest(F.datediff(F.coalesce("first_claim", F.lit(as_of)), "sale_date"), F.lit(0))
    per_product = (sales.join(first, "sale_id", "left").groupBy("product_id", observed.alias("day"))
                   .agg(F.count("*").alias("sales"), F.count("first_claim").alias("first_claims")))
    per_day = (per_product.join(current_products(t, "category_id"), "product_id", "left").groupBy("category_id", "day")
               .agg(F.sum("sales").alias("sales"), F.sum("first_claims").alias("first_claims")))
    # A category has one row per day at most.
    longest_first = Window.partitionBy("category_id").orderBy(F.desc("day"))
    shortest_first = Window.partitionBy("category_id").orderBy("day")
    return (per_day.withColumn("at_risk", F.sum("sales").over(longest_first)).where("first_claims > 0")
            .withColumn("claim_free_share", F.product(1 - F.col("first_claims") / F.col("at_risk")).over(shortest_first))
            .select("category_id", "day", "at_risk", "first_claims", "claim_free_share"))


CLAIM_FREE_SURVIVAL_BY_CATEGORY_SQL = "WITH " + CURRENT_ROWS + """,
f AS (SELECT sale_id, min(claim_date) AS d FROM cc WHERE claim_date <= DATE '2024-12-31' GROUP BY sale_id),
o AS (SELECT pr.category_id, greatest(date_diff('day', cs.sale_date, coalesce(f.d, DATE '2024-12-31')), 0) AS day, f.d
  FROM cs LEFT JOIN f ON cs.sale_id = f.sale_id LEFT JOIN pr ON cs.product_id = pr.product_id
  WHERE cs.sale_date <= DATE '2024-12-31'),
g AS (SELECT category_id, day, count(*) AS n, count(d) AS c FROM o GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY category_id ORDER BY day DESC) AS at_risk FROM g)
SELECT category_id, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, c AS first_claims,
       product(1 - c / at_risk) OVER (PARTITION BY category_id ORDER BY day) AS claim_free_share
FROM r WHERE c > 0
"""


def _quarter(date: "Column | str") -> Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def _quarter_name(quarter: "Column | str") -> Column:
    quarter = F.col(quarter) if isinstance(quarter, str) else quarter
    return F.format_string("%d-Q%d", F.floor(quarter / 4), quarter % 4 + 1)


def expected_warranty_claims(spark: SparkSession, source: "str | RetailTables",
                             as_of: dt.date = AS_OF) -> DataFrame:
    """Claims that each quarter's sales of a category will have drawn in the end.

    Claims so far are carried on by the growth that earlier quarters of the
    category showed from each age to the next (chain ladder).
    """
    t = retail_tables(spark, source)
    sales, claims = _until(t, as_of)
    filed = claims.groupBy("sale_id", _quarter("claim_date").alias("claim_quarter")).agg(F.count("*").alias("claims"))
    dated = sales.select("sale_id", "product_id", _quarter("sale_date").alias("quarter"))
    last = as_of.year * 4 + (as_of.month - 1) // 3
    categories = current_products(t, "category_id")
    cohorts = (dated.groupBy("product_id", "quarter").agg(F.count("*").alias("sales"))
               .join(categories, "product_id", "left").groupBy("category_id", "quarter")
               .agg(F.sum("sales").alias("sales")))
    lag = F.greatest(F.col("claim_quarter") - F.col("quarter"), F.lit(0))
    grown = (dated.join(filed, "sale_id").groupBy("product_id", "quarter", lag.alias("lag")).agg(F.sum("claims").alias("claims"))
             .join(categories, "product_id", "left")
             .select("category_id", "quarter", F.explode(F.sequence("lag", last - F.col("quarter"))).alias("age"), "claims")
             .groupBy("category_id", "quarter", "age").agg(F.sum("claims").alias("claims")))
    # The count at an age ends the step from the age before and, but for the newest count, starts the next.
    steps = grown.select("category_id", F.explode(F.array(
        F.struct((F.col("age") - 1).alias("age"), F.col("claims").alias("after"), F.lit(0).cast("long").alias("before")),
        F.struct("age", F.lit(0).cast("long").alias("after"),
                 F.when(F.col("age") < last - F.col("quarter"), F.col("claims")).otherwise(0).alias("before")))).alias("s"))
    growth = (steps.select("category_id", "s.*").where("age >= 0").groupBy("category_id", "age")
              .agg(F.sum("after").alias("after"), F.sum("before").alias("before"))
              .select("category_id", "age", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth")))
    so_far = grown.where(F.col("age") == last - F.col("quarter")).select("category_id", "quarter", F.col("claims").alias("so_far"))
    counted = (cohorts.withColumn("so_far", F.lit(0).cast("long")).unionByName(so_far.withColumn("sales", F.lit(0).cast("long")))
               .groupBy("category_id", "quarter").agg(F.sum("sales").alias("sales"), F.sum("so_far").alias("so_far"))
               .withColumn("age", last - F.col("quarter")))
    # A category has one row per quarter and one per age.
    from_age = Window.partitionBy("category_id").orderBy(F.desc("age")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (counted.withColumn("growth", F.lit(1.0)).unionByName(growth, allowMissingColumns=True)
            .withColumn("factor", F.product("growth").over(from_age)).where("quarter IS NOT NULL")
            .select("category_id", _quarter_name("quarter").alias("sale_quarter"), "sales", F.col("so_far").alias("claims_so_far"),
                    (F.col("so_far") * F.col("factor")).alias("expected_claims")))


EXPECTED_WARRANTY_CLAIMS_SQL = "WITH " + CURRENT_ROWS + """,
s AS (SELECT cs.sale_id, pr.category_id, year(sale_date) * 4 + quarter(sale_date) - 1 AS q
  FROM cs LEFT JOIN pr ON cs.product_id = pr.product_id WHERE sale_date <= DATE '2024-12-31'),
k AS (SELECT s.category_id, s.q, year(claim_date) * 4 + quarter(claim_date) - 1 - s.q AS lag
  FROM cc JOIN s ON cc.sale_id = s.sale_id WHERE claim_date <= DATE '2024-12-31'),
c AS (SELECT category_id, q, 2024 * 4 + 3 - q AS age, count(*) AS sales FROM s GROUP BY ALL),
n AS (SELECT c.category_id, c.q, c.age, a.a,
    (SELECT count(*) FROM k WHERE k.category_id IS NOT DISTINCT FROM c.category_id AND k.q = c.q AND k.lag <= a.a) AS n
  FROM c JOIN (SELECT unnest(range(0, 400)) AS a) a ON a.a <= c.age),
g AS (SELECT x.category_id, x.a, CASE WHEN sum(x.n) > 0 THEN sum(y.n) / sum(x.n) ELSE 1 END AS growth
  FROM n x JOIN n y ON x.category_id IS NOT DISTINCT FROM y.category_id AND x.q = y.q AND y.a = x.a + 1
  GROUP BY ALL)
SELECT c.category_id, (c.q // 4) || '-Q' || (c.q % 4 + 1) AS sale_quarter, c.sales, n.n AS claims_so_far,
  n.n * coalesce((SELECT product(growth) FROM g WHERE g.category_id IS NOT DISTINCT FROM c.category_id AND g.a >= c.age), 1)
    AS expected_claims
FROM c JOIN n ON c.category_id IS NOT DISTINCT FROM n.category_id AND c.q = n.q AND n.a = c.age
"""


def product_claim_outliers(spark: SparkSession, source: "str | RetailTables", threshold: float = 3) -> DataFrame:
    """Products with more claimed sales than others of their category and quarter would explain.

    ``score`` counts standard deviations above the expected number.
    """
    t = retail_tables(spark, source)
    claimed = t.warranty_claims.select("sale_id").distinct().withColumn("claimed", F.lit(1))
    per_product = (current_sales(t).where("sale_date IS NOT NULL AND product_id IS NOT NULL").join(claimed, "sale_id", "left")
                   .groupBy("product_id", _quarter("sale_date").alias("quarter"))
                   .agg(F.count("*").alias("n"), F.count("claimed").alias("c"))
                   .join(current_products(t, "category_id"), "product_id"))
    usual = per_product.groupBy(F.col("category_id").alias("_category"), F.col("quarter").alias("_quarter")).agg((F.sum("c") / F.sum("n")).alias("p"))
    same = F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("quarter") == F.col("_quarter"))
    found = (per_product.join(usual, same).groupBy("product_id", "category_id")
             .agg(F.sum("n").alias("sales"), F.sum("c").alias("claimed_sales"), F.sum(F.col("n") * F.col("p")).alias("expected_claimed_sales"),
                  F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("variance")))
    score = (F.col("claimed_sales") - F.col("expected_claimed_sales")) / F.sqrt("variance")
    return (found.withColumn("score", F.when(F.col("variance") > 0, round_half_away(score, 4)))
            .withColumn("flagged", F.coalesce(F.col("score") >= threshold, F.lit(False))).drop("variance"))


PRODUCT_CLAIM_OUTLIERS_SQL = "WITH " + CURRENT_ROWS + """,
s AS (SELECT cs.product_id, pr.category_id, year(sale_date) * 4 + quarter(sale_date) AS q,
    CASE WHEN cs.sale_id IN (SELECT sale_id FROM warranty_claims WHERE sale_id IS NOT NULL) THEN 1 ELSE 0 END AS c
  FROM cs JOIN pr ON cs.product_id = pr.product_id WHERE sale_date IS NOT NULL),
p AS (SELECT *, avg(c) OVER (PARTITION BY category_id, q) AS p FROM s),
r AS (SELECT product_id, category_id, count(*) AS sales, CAST(sum(c) AS BIGINT) AS claimed_sales, sum(p) AS e, sum(p * (1 - p)) AS v
  FROM p GROUP BY ALL),
z AS (SELECT *, CASE WHEN v > 0 THEN round((claimed_sales - e) / sqrt(v), 4) END AS score FROM r)
SELECT product_id, category_id, sales, claimed_sales, e AS expected_claimed_sales, score, coalesce(score >= 3, false) AS flagged FROM z
"""


def pending_claims_backlog(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Per month of loading: claims received, opened, closed and still open at its end.

    A claim is open while its latest version says ``Pending``.
    """
    t = retail_tables(spark, source)
    month = F.trunc(F.col("loaded_at").cast("date"), "month")
    at_end = latest_per_key(t.warranty_claims.withColumn("month", month), ["claim_id", "month"], "loaded_at", CLAIM_TIES)
    versions = Window.partitionBy("claim_id").orderBy("month")
    is_open = F.coalesce(F.col("repair_status") == "Pending", F.lit(False)).cast("long")
    changes = (at_end.select("claim_id", "month", is_open.alias("open"), F.row_number().over(versions).alias("version"))
               .withColumn("before", F.coalesce(F.lag("open").over(versions), F.lit(0).cast("long")))
               .groupBy("month").agg(F.count_if(F.col("version") == 1).alias("received"), F.count_if(F.col("open") > F.col("before")).alias("opened"),
                                     F.count_if(F.col("open") < F.col("before")).alias("closed")))
    months = (changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
              .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("received", "opened", "closed")]
    so_far = Window.orderBy("month")  # one row per calendar month
    return (months.join(changes, "month", "left").select("month", *counts)
            .withColumn("open_claims", F.sum(F.col("opened") - F.col("closed")).over(so_far))
            .withColumn("month", F.date_format("month", "yyyy-MM")))


PENDING_CLAIMS_BACKLOG_SQL = """
WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH)) AS m FROM warranty_claims),
e AS (SELECT m.m, w.claim_id, bool_and(w.loaded_at >= m.m) AS fresh,
    first(w.repair_status ORDER BY w.loaded_at DESC, w.repair_status NULLS LAST, w.claim_date NULLS LAST, w.sale_id NULLS LAST) AS s
  FROM m JOIN warranty_claims w ON w.loaded_at < m.m + INTERVAL 1 MONTH GROUP BY ALL),
o AS (SELECT *, coalesce(s = 'Pending', false) AS o, coalesce(lag(s = 'Pending') OVER (PARTITION BY claim_id ORDER BY m), false) AS b FROM e)
SELECT strftime(m, '%Y-%m') AS month, count(*) FILTER (WHERE fresh) AS received, count(*) FILTER (WHERE o AND NOT b) AS opened,
       count(*) FILTER (WHERE b AND NOT o) AS closed, count(*) FILTER (WHERE o) AS open_claims
FROM o GROUP BY m
"""


def _sold_products(t: RetailTables, as_of: dt.datetime | None, lookback_years: int, low: float, high: float) -> DataFrame:
    """Price ``x`` and number of claims ``y`` of products sold lately, once for their price range and once for all."""
    sold = (t.sale_records.where(F.col("sale_date") >= F.lit(_first_claim_day(as_of, lookback_years)))
            .where("product_id IS NOT NULL").select("sale_id", "product_id").distinct())
    claims = t.warranty_claims.where("sale_id IS NOT NULL").select("sale_id", "claim_id").distinct()
    per_product = sold.join(claims, "sale_id", "left").groupBy("product_id").agg(F.count_distinct("claim_id").alias("y"))
    price_range = (F.when(F.col("price") < low, "LOW RANGE PRODUCT").when(F.col("price") <= high, "MID RANGE PRODUCT")
                   .otherwise("HIGH RANGE PRODUCT"))
    return (per_product.join(current_products(t, "price"), "product_id").where("price IS NOT NULL")
            .select("product_id", F.explode(F.array(price_range, F.lit("ALL"))).alias("product_range"), F.col("price").cast("double").alias("x"), "y"))


def price_claim_correlation_of_sold(spark: SparkSession, source: "str | RetailTables", as_of: dt.datetime | None = DEFAULT_AS_OF,
                                    lookback_years: int = 5, low: float = 500, high: float = 1000) -> DataFrame:
    """Correlation of price and number of claims over all products sold lately, per price range and overall.

    Products without claims count as points with 0 claims.
    """
    points = _sold_products(retail_tables(spark, source), as_of, lookback_years, low, high)
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return points.groupBy("product_range").agg(F.count("*").alias("products"), F.sum("y").alias("claims"),
                                               F.when(varied, round_half_away(F.corr("x", F.col("y").cast("double")), 4)).alias("correlation"))


PRICE_CLAIM_CORRELATION_OF_SOLD_SQL = "WITH " + CURRENT_ROWS + """,
k AS (SELECT DISTINCT product_id, sale_id FROM sale_records
  WHERE CAST(sale_date AS TIMESTAMP) >= TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 5 YEAR),
y AS (SELECT k.product_id, count(DISTINCT w.claim_id) AS y FROM k LEFT JOIN warranty_claims w ON k.sale_id = w.sale_id GROUP BY ALL),
p AS (SELECT CASE WHEN price < 500 THEN 'LOW RANGE PRODUCT' WHEN price <= 1000 THEN 'MID RANGE PRODUCT' ELSE 'HIGH RANGE PRODUCT' END AS r,
    CAST(price AS DOUBLE) AS x, y FROM y JOIN pr ON y.product_id = pr.product_id WHERE price IS NOT NULL),
b AS (SELECT * FROM p UNION ALL SELECT 'ALL', x, y FROM p)
SELECT r AS product_range, count(*) AS products, CAST(sum(y) AS BIGINT) AS claims,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 4) END AS correlation
FROM b GROUP BY r
"""


#: Chance that a Poisson number of mean 1 is at most 0, 1, 2 and so on.
_POISSON = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(12)]


def price_claim_correlation_interval(spark: SparkSession, source: "str | RetailTables", as_of: dt.datetime | None = DEFAULT_AS_OF,
                                     lookback_years: int = 5, low: float = 500, high: float = 1000,
                                     samples: int = 400, level: float = 0.95) -> DataFrame:
    """How sure the correlation of price and claims is: the range it keeps to when the catalogue is drawn anew.

    Each sample counts every product a Poisson number of times, which follows
    from its id and the sample's number, so that tasks need not agree on
    draws and a rerun gives the same result.  Only sums per sample are
    shuffled.  ``lower`` and ``upper`` enclose ``level`` of the samples'
    correlations; they are NULL where no sample has two prices and two counts.
    """
    points = _sold_products(retail_tables(spark, source), as_of, lookback_years, low, high)
    draw = F.shiftrightunsigned(F.xxhash64("product_id", "sample"), 11) / F.lit(float(1 << 53))
    times = sum((F.when(draw >= chance, 1.0).otherwise(0.0) for chance in _POISSON), F.lit(0.0))
    drawn = points.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples))))
    # Sample 0 is the catalogue as it is.
    w = F.when(F.col("sample") == 0, 1.0).otherwise(times)
    total = lambda term: F.sum(F.expr(f"w * {term}"))
    sums = (drawn.select("product_range", "sample", w.alias("w"), "x", F.col("y").cast("double").alias("y")).where("w > 0").groupBy("product_range", "sample")
            .agg(F.sum("w").alias("n"), total("x").alias("sx"), total("y").alias("sy"), total("x * x").alias("sxx"), total("y * y").alias("syy"),
                 total("x * y").alias("sxy"), ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied")))
    r = F.when(F.col("varied"), F.expr("try_divide(n * sxy - sx * sy, sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)))"))
    rest = F.when(F.col("sample") > 0, F.col("r"))
    return (sums.withColumn("r", r).groupBy("product_range")
            .agg(F.max(F.when(F.col("sample") == 0, F.col("n"))).cast("long").alias("products"),
                 round_half_away(F.max(F.when(F.col("sample") == 0, F.col("r"))), 4).alias("correlation"),
                 round_half_away(F.percentile(rest, (1 - level) / 2), 4).alias("lower"),
                 round_half_away(F.percentile(rest, (1 + level) / 2), 4).alias("upper")))


def paid_repair_share_ranking(spark: SparkSession, source: "str | RetailTables", status: str = "Paid Repaired") -> DataFrame:
    """Stores by the share of paid repairs to expect of them, highest first.

    A store with two claims, both paid, has a share of 1 by luck.  Here each
    share is drawn towards that of the whole chain, the more so the fewer
    claims the store has and the less stores differ beyond chance.  The
    likeness of claims within a store comes from the spread of all shares by
    the method of moments.  Current claims with a status count, once each;
    stores without any are left out.
    """
    t = retail_tables(spark, source)
    claims = (current_claims(t).where("repair_status IS NOT NULL AND sale_id IS NOT NULL").groupBy("sale_id")
              .agg(F.count("*").alias("claims"), F.count_if(F.col("repair_status") == status).alias("paid")))
    stores = dimension(t, "stores", dimension_survivors(t.stores, "store_id").select("store_id", "store_name"))
    per_store = (current_sales(t).select("sale_id", "store_id").join(claims, "sale_id").groupBy("store_id")
                 .agg(F.sum("claims").alias("claims"), F.sum("paid").alias("paid_repairs")).join(stores, "store_id"))
    chain = per_store.agg(F.count("*").alias("k"), F.sum("claims").cast("double").alias("n"), F.sum("paid_repairs").cast("double").alias("x"),
                          F.sum(F.expr("double(claims) * claims")).alias("nn"), F.sum(F.expr("double(paid_repairs) * paid_repairs / claims")).alias("s"))
    spread = "(x / n * (1 - x / n))"
    likeness = F.expr(f"try_divide(s - x * x / n - {spread} * (k - 1), {spread} * (n - nn / n - (k - 1)))")
    chain = chain.where("k > 0").select(F.expr("x / n").alias("mean"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(likeness, F.lit(0.0)))).alias("likeness"))
    return (per_store.crossJoin(F.broadcast(chain))  # one row
            .select("store_id", "store_name", "claims", "paid_repairs", F.expr("double(paid_repairs) / claims").alias("paid_share"),
                    F.expr("(likeness * paid_repairs + (1 - likeness) * mean) / (likeness * claims + 1 - likeness)").alias("expected_share"))
            .orderBy(F.desc("expected_share"), "store_id"))


PAID_REPAIR_SHARE_RANKING_SQL = "WITH " + CURRENT_ROWS + """,
p AS (SELECT st.store_id, st.store_name, count(*) AS n, count(*) FILTER (WHERE cc.repair_status = 'Paid Repaired') AS x
  FROM cc JOIN cs ON cc.sale_id = cs.sale_id JOIN st ON cs.store_id = st.store_id WHERE cc.repair_status IS NOT NULL GROUP BY ALL),
m AS (SELECT sum(x) / sum(n) AS m, count(*) - 1 AS k FROM p),
v AS (SELECT any_value(m) AS m, (sum(n * (x / n - m) ** 2) - any_value(m * (1 - m) * k))
    / nullif(any_value(m * (1 - m)) * (sum(n) - sum(n * n) / sum(n) - any_value(k)), 0) AS r FROM p, m),
c AS (SELECT m, coalesce(greatest(0, least(1, r)), 0) AS r FROM v)
SELECT store_id, store_name, n AS claims, x AS paid_repairs, x / n AS paid_share, (r * x + (1 - r) * m) / (r * n + 1 - r) AS expected_share
FROM p, c ORDER BY expected_share DESC, store_id
"""
