"""Equal-count tiles over a ranking, without a single-partition window.

``ntile(n) OVER (ORDER BY v)`` needs every row in one task.  Here the rows
are first collapsed to distinct values with their multiplicity, so a value
shared by a third of all rows is one row.  The distinct values are cut into
range buckets by approximate quantiles, a running count inside each bucket
plus the bucket's offset gives each value its exact first position, and
positions map to tiles by arithmetic.  Only per-bucket totals (a few hundred
rows at most) pass through one task.

Rows with equal values are interchangeable, so which of them lands in which
tile does not change any tile's row count or sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _tile_of(pos: Column, q: Column, r: Column) -> Column:
    """1-based tile of the 0-based position ``pos``; the first ``r`` tiles hold ``q + 1`` rows."""
    big = r * (q + 1)
    return F.when(pos < big, F.call_function("div", pos, q + 1) + 1) \
            .otherwise(r + F.call_function("div", pos - big, F.greatest(q, F.lit(1))) + 1)


def _tile_start(tile: Column, q: Column, r: Column) -> Column:
    """0-based first position of the 1-based ``tile``."""
    return (tile - 1) * q + F.least(tile - 1, r)


def _bucket_count(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def equal_count_tiles(rows: DataFrame, value: str, tiles: int,
                      buckets: int | None = None) -> DataFrame:
    """Tile totals of ``rows`` ordered by ``value`` descending, NULL last.

    The rows are cut into ``tiles`` consecutive tiles whose sizes differ by at
    most one, larger tiles first; fewer rows than tiles give fewer tiles.
    Returns ``tile`` (1 = highest values), ``rows`` and ``total`` (sum of
    ``value`` over the tile, NULL when all its values are NULL).
    """
    if tiles < 1:
        raise ValueError("tiles must be at least 1")
    spark = rows.sparkSession
    nb = buckets or _bucket_count(spark)

    values = rows.groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))

    # Quantile boundaries of the distinct values, descending bucket order.
    probs = [i / nb for i in range(1, nb)]
    stats = values.agg(
        F.sum("c").alias("n"),
        (F.percentile_approx(F.col("v").cast("double"), probs, 10 * nb) if probs
         else F.array().cast("array<double>")).alias("bounds"),
    )
    keyed = (values.crossJoin(F.broadcast(stats))
             .withColumn("bucket", F.when(
                 F.col("v").isNull(), F.lit(nb)).otherwise(
                 F.size(F.filter("bounds", lambda b: b > F.col("v").cast("double"))))))

    per_bucket = keyed.groupBy("bucket").agg(F.sum("c").alias("bucket_rows"))
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bucket_rows").over(
            Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("offset"))

    inside = Window.partitionBy("bucket").orderBy(F.col("v").desc_nulls_last()) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    placed = (keyed.join(F.broadcast(offsets), "bucket")
              .withColumn("start", F.col("offset") + F.coalesce(F.sum("c").over(inside), F.lit(0)))
              .withColumn("q", F.call_function("div", F.col("n"), F.lit(tiles)))
              .withColumn("r", F.pmod(F.col("n"), F.lit(tiles))))

    q, r, start, c = F.col("q"), F.col("r"), F.col("start"), F.col("c")
    spanned = placed.withColumn(
        "tile", F.explode(F.sequence(_tile_of(start, q, r), _tile_of(start + c - 1, q, r))))
    tile = F.col("tile")
    overlap = (F.least(start + c, _tile_start(tile + 1, q, r))
               - F.greatest(start, _tile_start(tile, q, r)))
    return (spanned.withColumn("overlap", overlap)
            .groupBy("tile")
            .agg(F.sum("overlap").alias("rows"),
                 F.sum(F.col("v") * F.col("overlap")).alias("total"))
            .select(F.col("tile").cast("bigint").alias("tile"),
                    F.col("rows").cast("bigint").alias("rows"), "total"))
