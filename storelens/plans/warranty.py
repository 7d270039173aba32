"""Warranty claim reports.

The one large join here is sales with claims on ``sale_id``; both sides grow
with the load volume, so it is a shuffle join and never a broadcast.  Where
a report only needs how many claims a sale has, the claims are first reduced
to one row per ``sale_id`` (partially, before the shuffle), and a sale with
``k`` claims then stands for ``k`` joined pairs: its units count ``k`` times
and its claims ``k``.  Dimensions join last, on aggregated rows.

Rows count as stored: copies of a sale or claim each count, a key stored
twice joins twice, and NULL keys join nothing.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import in_years, plain_text, round_half_away, rounded_ratio
from storelens.operators import claims_per_sale, dealt_by_sale, dimension, hashed_claims, top_rows
from storelens.sources import RetailTables, retail_tables

NO_CLAIM_LABEL = "No Claim Chance"
# Price band labels, lowest band first.
PRICE_BANDS = ("LOW RANGE PRODUCT", "MID RANGE PRODUCT", "HIGH RANGE PRODUCT")
DEFAULT_AS_OF = dt.datetime(2024, 12, 31, 12, 0, 0)


def _claims_by_sale(t: RetailTables) -> DataFrame:
    """The claims that name a sale, each with the others of its sale."""
    return dealt_by_sale(t, t.warranty_claims.where(F.col("sale_id").isNotNull()))


def _claimed_store_ids(t: RetailTables) -> DataFrame:
    """Distinct store ids with at least one sale that has a claim."""
    claimed = (dealt_by_sale(t, t.sale_records.select("store_id", "sale_id"))
               .join(hashed_claims(t, _claims_by_sale(t).select("sale_id")), "sale_id", "left_semi"))
    return claimed.where(F.col("store_id").isNotNull()).select("store_id").distinct()


def stores_without_claims(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Every stores row whose id never had a claimed sale, copies included, by id."""
    t = retail_tables(spark, source)
    return (t.stores.select("store_id", "store_name")
            .join(_claimed_store_ids(t), "store_id", "left_anti")
            .orderBy("store_id", "store_name"))


STORES_WITHOUT_CLAIMS_SQL = """
SELECT store_id, store_name FROM stores
WHERE store_id NOT IN (
  SELECT s.store_id FROM sale_records s JOIN warranty_claims w ON s.sale_id = w.sale_id
  WHERE s.store_id IS NOT NULL)
ORDER BY store_id
"""


def claim_free_store_count(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Number of distinct store ids in stores that never had a claimed sale."""
    t = retail_tables(spark, source)
    ids = t.stores.select("store_id").distinct().join(_claimed_store_ids(t), "store_id", "left_anti")
    return ids.agg(F.count(F.lit(1)).alias("store_count"))


CLAIM_FREE_STORE_COUNT_SQL = """
SELECT count(DISTINCT store_id) AS store_count FROM stores
WHERE store_id NOT IN (
  SELECT s.store_id FROM sale_records s JOIN warranty_claims w ON s.sale_id = w.sale_id
  WHERE s.store_id IS NOT NULL)
"""


def claim_status_share(spark: SparkSession, source: "str | RetailTables",
                       status: str = "Warranty Void") -> DataFrame:
    """Percentage of all claim rows whose status equals ``status`` exactly, 4 decimals.

    NULL statuses count in the denominator only; NULL for an empty table.
    """
    t = retail_tables(spark, source)
    return t.warranty_claims.agg(
        rounded_ratio(F.count_if(F.col("repair_status") == status), F.count(F.lit(1)), 4)
        .alias("percentage"))


CLAIM_STATUS_SHARE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
  CAST((count(*) FILTER (WHERE repair_status = 'Warranty Void') * 2000000 + count(*))
       // (2 * count(*)) AS DOUBLE) / 10000 END AS percentage
FROM warranty_claims
"""


def claims_by_status(spark: SparkSession, source: "str | RetailTables",
                     year: int = 2020) -> DataFrame:
    """Claim rows per status in ``year`` plus a grand total row.

    The total row and the group of NULL statuses are both labelled
    ``total_claims``.  A year without claims gives no rows.
    """
    t = retail_tables(spark, source)
    claims = t.warranty_claims.where(in_years("claim_date", [year])).select("repair_status")
    return (claims.rollup("repair_status").agg(F.count(F.lit(1)).alias("warranty_claims"))
            .select(F.coalesce("repair_status", F.lit("total_claims")).alias("repair_status"),
                    "warranty_claims"))


CLAIMS_BY_STATUS_SQL = """
SELECT coalesce(repair_status, 'total_claims') AS repair_status, count(*) AS warranty_claims
FROM warranty_claims WHERE year(claim_date) = 2020
GROUP BY ROLLUP (repair_status) HAVING count(*) > 0
"""


def _dated_pairs(t: RetailTables, claims: DataFrame | None = None) -> DataFrame:
    """Claim-sale pairs on sale_id as (claim_date, sale_date, pairs), without listing pairs.

    Each side is first reduced to one row per (sale_id, date) with its row
    count, so a sale stored many times with many claims joins as one row per
    distinct date pair and ``pairs`` carries the product of the counts.  Sales
    without claims are dropped before that, so tasks hold only claimed ones.
    """
    claims = t.warranty_claims if claims is None else claims
    # Dealt by sale_id once, which serves the counts and the join.
    per_claim_day = hashed_claims(t, dealt_by_sale(t, claims.select("sale_id", "claim_date")
                                                   .where(F.col("sale_id").isNotNull() & F.col("claim_date").isNotNull()))
                                  .groupBy("sale_id", "claim_date").agg(F.count(F.lit(1)).alias("nc")))
    per_sale_day = (dealt_by_sale(t, t.sale_records.select("sale_id", "sale_date")
                                  .where(F.col("sale_date").isNotNull()))
                    .join(per_claim_day, "sale_id", "left_semi")
                    .groupBy("sale_id", "sale_date").agg(F.count(F.lit(1)).alias("ns")))
    return (per_sale_day.join(per_claim_day, "sale_id")
            .select("claim_date", "sale_date", (F.col("nc") * F.col("ns")).alias("pairs")))


def claims_within_days(spark: SparkSession, source: "str | RetailTables",
                       days: int = 180) -> DataFrame:
    """Claim-sale pairs where the claim is at most ``days`` after the sale.

    There is no lower bound: a claim dated before its sale counts.
    """
    t = retail_tables(spark, source)
    within = F.datediff("claim_date", "sale_date") <= days
    return (_dated_pairs(t)
            .agg(F.coalesce(F.sum(F.when(within, F.col("pairs"))), F.lit(0)).cast("bigint")
                 .alias("warranty_claims")))


CLAIMS_WITHIN_DAYS_SQL = """
SELECT count(*) AS warranty_claims
FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
WHERE date_diff('day', s.sale_date, w.claim_date) <= 180
"""


def _claim_weight():
    """Pairs a sale row stands for once joined to its claims: at least one."""
    return F.greatest(F.coalesce(F.col("claims"), F.lit(0)), F.lit(1))


def claims_for_recent_launches(spark: SparkSession, source: "str | RetailTables",
                               launch_years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Claims and units per product name for products launched in ``launch_years``.

    Each sale pairs with each of its claims, or stands alone, so a sale with
    two claims adds its units twice.  Names without claims are dropped.
    """
    t = retail_tables(spark, source)
    cohort = dimension(t, "products", t.products.where(in_years("launch_date", launch_years))
                       .select("product_id", "product_name"))
    sales = t.sale_records.select("sale_id", "product_id", "quantity").join(cohort, "product_id")
    pairs = dealt_by_sale(t, sales).join(hashed_claims(t, claims_per_sale(_claims_by_sale(t))), "sale_id", "left")
    return (pairs.groupBy("product_name")
            .agg(F.sum(F.coalesce("claims", F.lit(0))).alias("warranty_claims"),
                 F.sum(F.col("quantity") * _claim_weight()).alias("total_sales"))
            .where(F.col("warranty_claims") > 0)
            .orderBy("product_name"))


CLAIMS_FOR_RECENT_LAUNCHES_SQL = """
SELECT p.product_name, count(w.claim_id) AS warranty_claims,
       CAST(sum(s.quantity) AS BIGINT) AS total_sales
FROM sale_records s LEFT JOIN warranty_claims w ON s.sale_id = w.sale_id
JOIN products p ON s.product_id = p.product_id
WHERE year(p.launch_date) IN (2022, 2023)
GROUP BY p.product_name HAVING count(w.claim_id) > 0
ORDER BY p.product_name
"""


def _claims_by_category(t: RetailTables, claim_years: Sequence[int]) -> DataFrame:
    counts = claims_per_sale(_claims_by_sale(t).where(in_years("claim_date", claim_years)))
    per_product = (dealt_by_sale(t, t.sale_records.select("sale_id", "product_id")).join(hashed_claims(t, counts), "sale_id")
                   .groupBy("product_id").agg(F.sum("claims").alias("claims")))
    products = dimension(t, "products", t.products.select("product_id", "category_id"))
    categories = dimension(t, "categories", t.categories.select("category_id", "category_name"))
    return (per_product.join(products, "product_id").join(categories, "category_id")
            .groupBy("category_id", "category_name")
            .agg(F.sum("claims").alias("warranty_claims")))


def claims_by_category(spark: SparkSession, source: "str | RetailTables",
                       claim_years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Claims filed in ``claim_years`` per (category_id, category_name), most first."""
    t = retail_tables(spark, source)
    return (_claims_by_category(t, claim_years)
            .orderBy(F.col("warranty_claims").desc(), "category_id", "category_name"))


CLAIMS_BY_CATEGORY_SQL = """
SELECT c.category_id, c.category_name, count(*) AS warranty_claims
FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
JOIN products p ON s.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
WHERE year(w.claim_date) IN (2023, 2024)
GROUP BY c.category_id, c.category_name
ORDER BY warranty_claims DESC
"""


def top_claim_category(spark: SparkSession, source: "str | RetailTables",
                       claim_years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """The category row(s) of ``claims_by_category`` with the most claims; ties kept."""
    t = retail_tables(spark, source)
    return top_rows(_claims_by_category(t, claim_years), "warranty_claims")


TOP_CLAIM_CATEGORY_SQL = """
WITH a AS (
  SELECT c.category_id, c.category_name, count(*) AS warranty_claims
  FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
  JOIN products p ON s.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
  WHERE year(w.claim_date) IN (2023, 2024)
  GROUP BY c.category_id, c.category_name)
SELECT * FROM a WHERE warranty_claims = (SELECT max(warranty_claims) FROM a)
"""


def claim_rate_by_country(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Claims per 100 units per country as text, or a label when there are none.

    Units are summed over claim pairs, so claims multiply units.  The text
    is the ratio rounded to 2 decimals without trailing zeros; it is
    ``No Claim Chance`` when there are no claims and NULL when there are no
    units.
    """
    t = retail_tables(spark, source)
    per_sale = (dealt_by_sale(t, t.sale_records.select("sale_id", "store_id", "quantity"))
                .join(hashed_claims(t, claims_per_sale(_claims_by_sale(t))), "sale_id", "left"))
    per_store = (per_sale.groupBy("store_id")
                 .agg(F.sum(F.col("quantity") * _claim_weight()).alias("units"),
                      F.sum(F.coalesce("claims", F.lit(0))).alias("claims")))
    stores = dimension(t, "stores", t.stores.select("store_id", "country"))
    per_country = (per_store.join(stores, "store_id").groupBy("country")
                   .agg(F.sum("units").alias("total_sales"),
                        F.sum("claims").alias("warranty_claims")))
    units, claims = F.col("total_sales"), F.col("warranty_claims")
    text = (F.when(units.isNull() | (units == 0), F.lit(None).cast("string"))
            .when(claims == 0, F.lit(NO_CLAIM_LABEL))
            .otherwise(plain_text(rounded_ratio(claims, units, 2))))
    return (per_country.select("country", "total_sales", "warranty_claims",
                               text.alias("percentage_chance"))
            .orderBy(F.col("country").asc_nulls_first()))


CLAIM_RATE_BY_COUNTRY_SQL = """
WITH j AS (
  SELECT st.country, s.quantity, w.claim_id
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  LEFT JOIN warranty_claims w ON s.sale_id = w.sale_id),
a AS (
  SELECT country, CAST(sum(quantity) AS BIGINT) AS total_sales, count(claim_id) AS warranty_claims
  FROM j GROUP BY country),
r AS (
  SELECT *, CASE WHEN total_sales <> 0 THEN
    sign(warranty_claims) * sign(total_sales)
    * CAST((abs(warranty_claims) * 20000 + abs(total_sales)) // (2 * abs(total_sales)) AS DOUBLE) / 100
    END AS ratio
  FROM a)
SELECT country, total_sales, warranty_claims,
  CASE WHEN total_sales IS NULL OR total_sales = 0 THEN NULL
       WHEN warranty_claims = 0 THEN 'No Claim Chance'
       ELSE regexp_replace(regexp_replace(printf('%.2f', ratio), '0+$', ''), '\\.$', '') END
    AS percentage_chance
FROM r ORDER BY country NULLS FIRST
"""


def claim_chance_per_purchase(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Percentage chance that a purchase leads to a claim, for each country.

    A purchase is a distinct ``sale_id`` of the country, claimed if any claim
    names it; units, copies and second claims change nothing.
    """
    t = retail_tables(spark, source)
    stores = dimension(t, "stores", t.stores.select("store_id", "country").distinct())
    sales = t.sale_records.select("sale_id", "store_id").join(stores, "store_id").select("country", "sale_id").distinct()
    claimed = t.warranty_claims.select("sale_id").distinct().withColumn("claimed", F.lit(1))
    per_country = (sales.join(claimed, "sale_id", "left").groupBy("country")
                   .agg(F.count(F.lit(1)).alias("purchases"), F.count("claimed").alias("claimed_purchases")))
    chance = plain_text(rounded_ratio("claimed_purchases", "purchases", 2))
    return (per_country.withColumn("percentage_chance", F.when(F.col("claimed_purchases") == 0, F.lit(NO_CLAIM_LABEL)).otherwise(chance))
            .orderBy(F.col("country").asc_nulls_first()))


CLAIM_CHANCE_PER_PURCHASE_SQL = """
WITH a AS (
  SELECT st.country, count(DISTINCT s.sale_id) AS n,
         count(DISTINCT s.sale_id) FILTER (s.sale_id IN (SELECT sale_id FROM warranty_claims WHERE sale_id IS NOT NULL)) AS c
  FROM stores st JOIN sale_records s USING (store_id) GROUP BY 1)
SELECT country, n AS purchases, c AS claimed_purchases, CASE WHEN c = 0 THEN 'No Claim Chance' ELSE
  regexp_replace(regexp_replace(printf('%.2f', CAST((c * 20000 + n) // (2 * n) AS DOUBLE) / 100), '0+$', ''), '\\.$', '') END AS percentage_chance
FROM a ORDER BY country NULLS FIRST
"""


def _shift_years(ts: dt.datetime, years: int) -> dt.datetime:
    """Same calendar day ``years`` later (or earlier), 29 February becoming the 28th."""
    y = ts.year + years
    day = min(ts.day, calendar.monthrange(y, ts.month)[1])
    return ts.replace(year=y, day=day)


def _first_claim_day(as_of: dt.datetime | None, lookback_years: int) -> dt.date:
    """First claim date that, read as midnight, is at or after the cutoff instant."""
    as_of = as_of or dt.datetime.now()
    cutoff = _shift_years(as_of, -lookback_years)
    day = cutoff.date()
    return day if cutoff.time() == dt.time(0, 0) else day + dt.timedelta(days=1)


def _claims_by_price(t: RetailTables, as_of, lookback_years: int, low, high) -> DataFrame:
    first_day = _first_claim_day(as_of, lookback_years)
    counts = claims_per_sale(_claims_by_sale(t).where(F.col("claim_date") >= F.lit(first_day)))
    per_product = (dealt_by_sale(t, t.sale_records.select("sale_id", "product_id")).join(hashed_claims(t, counts), "sale_id")
                   .groupBy("product_id").agg(F.sum("claims").alias("claims")))
    products = dimension(t, "products", t.products.where(F.col("price").isNotNull())
                         .select("product_id", "price"))
    price = F.col("price")
    band = (F.when(price < F.lit(low), PRICE_BANDS[0])
            .when(price <= F.lit(high), PRICE_BANDS[1])
            .otherwise(PRICE_BANDS[2]))
    return (per_product.join(products, "product_id")
            .groupBy(band.alias("product_range"), F.col("price"))
            .agg(F.sum("claims").alias("total_warranty_claims"))
            .select("product_range", F.col("price").cast("double").alias("price_range"),
                    "total_warranty_claims"))


def claims_by_price(spark: SparkSession, source: "str | RetailTables",
                    as_of: dt.datetime | None = DEFAULT_AS_OF, lookback_years: int = 5,
                    low: float = 500, high: float = 1000) -> DataFrame:
    """Recent claims per exact product price, with its band.

    A claim is recent when its date, read as midnight, is at or after
    ``as_of`` minus ``lookback_years`` calendar years (time of day kept); there
    is no upper bound.  ``as_of=None`` reads the clock.  Bands: below ``low``,
    ``low`` to ``high`` inclusive, above ``high``.  NULL prices are dropped.
    """
    t = retail_tables(spark, source)
    return _claims_by_price(t, as_of, lookback_years, low, high).orderBy("price_range")


CLAIMS_BY_PRICE_SQL = """
SELECT CASE WHEN p.price < 500 THEN 'LOW RANGE PRODUCT'
            WHEN p.price <= 1000 THEN 'MID RANGE PRODUCT'
            ELSE 'HIGH RANGE PRODUCT' END AS product_range,
       CAST(p.price AS DOUBLE) AS price_range, count(*) AS total_warranty_claims
FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
JOIN products p ON s.product_id = p.product_id
WHERE CAST(w.claim_date AS TIMESTAMP) >= TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 5 YEAR
  AND p.price IS NOT NULL
GROUP BY 1, 2 ORDER BY price_range
"""


def price_claim_correlation(spark: SparkSession, source: "str | RetailTables",
                            as_of: dt.datetime | None = DEFAULT_AS_OF,
                            lookback_years: int = 5, low: float = 500,
                            high: float = 1000) -> DataFrame:
    """Population Pearson correlation of price and claim count over ``claims_by_price`` rows.

    One row per band present and one ``ALL`` row; 4 decimals; NULL with
    fewer than two points or a constant price or count.
    """
    t = retail_tables(spark, source)
    points = (_claims_by_price(t, as_of, lookback_years, low, high)
              .select("product_range", F.col("price_range").alias("x"),
                      F.col("total_warranty_claims").cast("double").alias("y")))
    stats = [F.count(F.lit(1)).alias("price_points"), F.covar_pop("x", "y").alias("cov"),
             F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy")]
    per_band = points.groupBy("product_range").agg(*stats)
    overall = points.agg(*stats).select(F.lit("ALL").alias("product_range"), "*")
    both = per_band.unionByName(overall)
    defined = (F.col("price_points") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    corr = F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))
    return both.select("product_range", "price_points",
                       F.when(defined, round_half_away(corr, 4)).alias("correlation"))


PRICE_CLAIM_CORRELATION_SQL = """
WITH pts AS (
  SELECT CASE WHEN p.price < 500 THEN 'LOW RANGE PRODUCT'
              WHEN p.price <= 1000 THEN 'MID RANGE PRODUCT'
              ELSE 'HIGH RANGE PRODUCT' END AS product_range,
         CAST(p.price AS DOUBLE) AS x, CAST(count(*) AS DOUBLE) AS y
  FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
  JOIN products p ON s.product_id = p.product_id
  WHERE CAST(w.claim_date AS TIMESTAMP) >= TIMESTAMP '2024-12-31 12:00:00' - INTERVAL 5 YEAR
    AND p.price IS NOT NULL
  GROUP BY 1, 2),
st AS (
  SELECT product_range, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pts GROUP BY product_range
  UNION ALL
  SELECT 'ALL', count(*), covar_pop(x, y), var_pop(x), var_pop(y) FROM pts)
SELECT product_range, n AS price_points,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN round(c / sqrt(vx * vy), 4) END AS correlation
FROM st
"""


def _paid_repair_share(t: RetailTables, status: str) -> DataFrame:
    counts = claims_per_sale(
        _claims_by_sale(t),
        with_status=F.count("repair_status"),
        paid=F.count_if(F.col("repair_status") == status))
    per_store = (dealt_by_sale(t, t.sale_records.select("sale_id", "store_id")).join(hashed_claims(t, counts), "sale_id")
                 .groupBy("store_id")
                 .agg(F.sum("with_status").alias("with_status"), F.sum("paid").alias("paid")))
    stores = dimension(t, "stores", t.stores.select("store_id", "store_name"))
    return (per_store.join(stores, "store_id")
            .groupBy("store_id", "store_name")
            .agg(F.sum("with_status").alias("total_claims"),
                 F.sum("paid").alias("total_paid_repaired"))
            .where(F.col("total_paid_repaired") > 0)
            .withColumn("percent_of_total_claims",
                        rounded_ratio("total_paid_repaired", "total_claims", 3)))


def paid_repair_share_by_store(spark: SparkSession, source: "str | RetailTables",
                               status: str = "Paid Repaired") -> DataFrame:
    """Paid repairs as a percentage of a store's claims with a status, 3 decimals.

    NULL statuses are not in the denominator; stores without a paid repair
    are dropped.
    """
    t = retail_tables(spark, source)
    return (_paid_repair_share(t, status)
            .orderBy(F.col("percent_of_total_claims").desc(), "store_id", "store_name"))


PAID_REPAIR_SHARE_BY_STORE_SQL = """
WITH a AS (
  SELECT st.store_id, st.store_name, count(w.repair_status) AS total_claims,
         count(*) FILTER (WHERE w.repair_status = 'Paid Repaired') AS total_paid_repaired
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  JOIN warranty_claims w ON s.sale_id = w.sale_id
  GROUP BY st.store_id, st.store_name)
SELECT *, CAST((total_paid_repaired * 200000 + total_claims) // (2 * total_claims) AS DOUBLE) / 1000
  AS percent_of_total_claims
FROM a WHERE total_paid_repaired > 0
ORDER BY percent_of_total_claims DESC
"""


def top_paid_repair_store(spark: SparkSession, source: "str | RetailTables",
                          status: str = "Paid Repaired") -> DataFrame:
    """The store row(s) with the highest rounded paid-repair share; ties kept."""
    t = retail_tables(spark, source)
    return top_rows(_paid_repair_share(t, status), "percent_of_total_claims")


TOP_PAID_REPAIR_STORE_SQL = """
WITH a AS (
  SELECT st.store_id, st.store_name, count(w.repair_status) AS total_claims,
         count(*) FILTER (WHERE w.repair_status = 'Paid Repaired') AS total_paid_repaired
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  JOIN warranty_claims w ON s.sale_id = w.sale_id
  GROUP BY st.store_id, st.store_name),
b AS (
  SELECT *, CAST((total_paid_repaired * 200000 + total_claims) // (2 * total_claims) AS DOUBLE) / 1000
    AS percent_of_total_claims
  FROM a WHERE total_paid_repaired > 0)
SELECT * FROM b WHERE percent_of_total_claims = (SELECT max(percent_of_total_claims) FROM b)
"""


def void_share_by_year(spark: SparkSession, source: "str | RetailTables",
                       status: str = "Warranty Void") -> DataFrame:
    """Per claim year (NULL a group): claim rows and the percentage with ``status``, 4 decimals."""
    t = retail_tables(spark, source)
    return (t.warranty_claims
            .groupBy(F.year("claim_date").cast("bigint").alias("claim_year"))
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.count_if(F.col("repair_status") == status).alias("void_claims"))
            .withColumn("void_percentage", rounded_ratio("void_claims", "claims", 4)))


VOID_SHARE_BY_YEAR_SQL = """
SELECT year(claim_date) AS claim_year, count(*) AS claims,
       count(*) FILTER (WHERE repair_status = 'Warranty Void') AS void_claims,
       CAST((count(*) FILTER (WHERE repair_status = 'Warranty Void') * 2000000 + count(*))
            // (2 * count(*)) AS DOUBLE) / 10000 AS void_percentage
FROM warranty_claims GROUP BY 1
"""


def days_to_claim_histogram(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Claim-sale pairs per 30-day band of ``claim_date - sale_date``.

    ``band = floor(days / 30)``, so claims dated before the sale fall in
    negative bands.  Pairs with a NULL date are left out.
    """
    t = retail_tables(spark, source)
    band = F.floor(F.datediff("claim_date", "sale_date") / 30).cast("bigint")
    return (_dated_pairs(t)
            .groupBy(band.alias("band"))
            .agg(F.sum("pairs").alias("claims"))
            .select("band", (F.col("band") * 30).alias("band_start"), "claims"))


DAYS_TO_CLAIM_HISTOGRAM_SQL = """
WITH d AS (
  SELECT CAST(floor(date_diff('day', s.sale_date, w.claim_date) / 30.0) AS BIGINT) AS band
  FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
  WHERE w.claim_date IS NOT NULL AND s.sale_date IS NOT NULL)
SELECT band, band * 30 AS band_start, count(*) AS claims FROM d GROUP BY band
"""


def claim_rate_by_category_year(spark: SparkSession,
                                source: "str | RetailTables") -> DataFrame:
    """Claims per 100 units per (category_id, sale year), each sale row's units once."""
    t = retail_tables(spark, source)
    per_sale = (dealt_by_sale(t, t.sale_records.select("sale_id", "product_id", "sale_date", "quantity"))
                .join(hashed_claims(t, claims_per_sale(_claims_by_sale(t))), "sale_id", "left"))
    per_product = (per_sale
                   .groupBy("product_id", F.year("sale_date").cast("bigint").alias("sale_year"))
                   .agg(F.sum("quantity").alias("units"),
                        F.sum(F.coalesce("claims", F.lit(0))).alias("claims")))
    products = dimension(t, "products", t.products.select("product_id", "category_id"))
    categories = dimension(t, "categories", t.categories.select("category_id"))
    return (per_product.join(products, "product_id").join(categories, "category_id")
            .groupBy("category_id", "sale_year")
            .agg(F.sum("units").alias("units"), F.sum("claims").alias("claims"))
            .withColumn("claims_per_100_units", rounded_ratio("claims", "units", 2)))


CLAIM_RATE_BY_CATEGORY_YEAR_SQL = """
WITH cps AS (
  SELECT sale_id, count(*) AS n FROM warranty_claims WHERE sale_id IS NOT NULL GROUP BY sale_id),
j AS (
  SELECT c.category_id, year(s.sale_date) AS sale_year, s.quantity, coalesce(cps.n, 0) AS n
  FROM sale_records s JOIN products p ON s.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
  LEFT JOIN cps ON s.sale_id = cps.sale_id),
a AS (
  SELECT category_id, sale_year, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(n) AS BIGINT) AS claims
  FROM j GROUP BY category_id, sale_year)
SELECT *, CASE WHEN units <> 0 THEN
  sign(claims) * sign(units) * CAST((abs(claims) * 20000 + abs(units)) // (2 * abs(units)) AS DOUBLE) / 100
  END AS claims_per_100_units
FROM a
"""


def claim_rate_by_price_band_year(spark: SparkSession, source: "str | RetailTables",
                                  low: float = 500, high: float = 1000) -> DataFrame:
    """Claims per 100 units per (price band, sale year), each sale row's units once.

    Bands are those of ``claims_by_price``: below ``low``, ``low`` to ``high``
    inclusive, above ``high``.  Products with a NULL price have no band and
    are left out.  Sales are reduced to one row per (product, year) before
    the product join, so the join carries aggregates, not sale rows.
    """
    t = retail_tables(spark, source)
    per_sale = (dealt_by_sale(t, t.sale_records.select("sale_id", "product_id", "sale_date", "quantity"))
                .join(hashed_claims(t, claims_per_sale(_claims_by_sale(t))), "sale_id", "left"))
    per_product = (per_sale
                   .groupBy("product_id", F.year("sale_date").cast("bigint").alias("sale_year"))
                   .agg(F.sum("quantity").alias("units"),
                        F.sum(F.coalesce("claims", F.lit(0))).alias("claims")))
    products = dimension(t, "products", t.products.where(F.col("price").isNotNull())
                         .select("product_id", "price"))
    price = F.col("price")
    band = (F.when(price < F.lit(low), PRICE_BANDS[0])
            .when(price <= F.lit(high), PRICE_BANDS[1])
            .otherwise(PRICE_BANDS[2]))
    return (per_product.join(products, "product_id")
            .groupBy(band.alias("product_range"), "sale_year")
            .agg(F.sum("units").alias("units"), F.sum("claims").alias("claims"))
            .withColumn("claims_per_100_units", rounded_ratio("claims", "units", 2)))


CLAIM_RATE_BY_PRICE_BAND_YEAR_SQL = """
WITH cps AS (
  SELECT sale_id, count(*) AS n FROM warranty_claims WHERE sale_id IS NOT NULL GROUP BY sale_id),
j AS (
  SELECT CASE WHEN p.price < 500 THEN 'LOW RANGE PRODUCT'
              WHEN p.price <= 1000 THEN 'MID RANGE PRODUCT'
              ELSE 'HIGH RANGE PRODUCT' END AS product_range,
         year(s.sale_date) AS sale_year, s.quantity, coalesce(cps.n, 0) AS n
  FROM sale_records s JOIN products p ON s.product_id = p.product_id
  LEFT JOIN cps ON s.sale_id = cps.sale_id
  WHERE p.price IS NOT NULL),
a AS (
  SELECT product_range, sale_year, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(n) AS BIGINT) AS claims
  FROM j GROUP BY product_range, sale_year)
SELECT *, CASE WHEN units <> 0 THEN
  sign(claims) * sign(units) * CAST((abs(claims) * 20000 + abs(units)) // (2 * abs(units)) AS DOUBLE) / 100
  END AS claims_per_100_units
FROM a
"""


def claims_before_sale(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Every claim-sale pair where the claim is dated before the sale, with the days early."""
    t = retail_tables(spark, source)
    claims = t.warranty_claims.select("claim_id", "sale_id", "claim_date")
    sales = t.sale_records.select("sale_id", "sale_date")
    return (claims.join(sales, "sale_id")
            .where(F.col("claim_date") < F.col("sale_date"))
            .select("claim_id", "sale_id", "claim_date", "sale_date",
                    F.datediff("sale_date", "claim_date").alias("days_early")))


CLAIMS_BEFORE_SALE_SQL = """
SELECT w.claim_id, w.sale_id, w.claim_date, s.sale_date,
       CAST(date_diff('day', w.claim_date, s.sale_date) AS INTEGER) AS days_early
FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
WHERE w.claim_date < s.sale_date
"""
