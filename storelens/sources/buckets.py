"""Sales and claims stored by ``sale_id``, for the many reports that join them.

Both facts are dealt into the same number of buckets once.  Every later join or
count by ``sale_id`` reads matching buckets side by side, so neither fact is
shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.storage import new_version, output_path
from storelens.sources.tables import RetailTables, register_database, retail_tables

FACTS = ("sale_records", "warranty_claims")
#: Sale rows per bucket, unless the number of buckets is given; some hundred megabytes.
BUCKET_ROWS = 5_000_000


def bucketed_tables(spark: SparkSession, root: str, database: str = "retail_by_sale", output: str | None = None, buckets: int | None = None) -> RetailTables:
    """Store both facts of ``root`` in buckets and show all five tables in ``database``; return them for use in reports.

    A later call replaces the tables in one step each.  Earlier files stay until their owner deletes them.
    """
    t = retail_tables(spark, root)
    count = buckets or t.row_count("sale_records") // BUCKET_ROWS + 1
    register_database(spark, root, database)
    folder = output_path(spark, "bucketed_tables", output)
    for name in FACTS:
        path = new_version(f"{folder}/{name}")
        stored = f"{database}.{name}_{path.rsplit('=', 1)[1].replace('-', '_')}"
        # One task writes each bucket, in one file.
        (t.table(name).repartition(count, "sale_id").write.bucketBy(count, "sale_id").sortBy("sale_id")
         .option("path", path).format("parquet").saveAsTable(stored))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {stored}")
    return RetailTables(spark, database=database, bucketed=True)


def build_bucketed_facts(spark: SparkSession, source: str) -> DataFrame:
    """Store both facts in buckets; return the rows in each table and its number of files."""
    from pyspark.sql import functions as F

    t = bucketed_tables(spark, source)
    counts = [t.table(name).groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("rows"))
              .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.count("*").alias("files"))
              .select(F.lit(name).alias("table_name"), "row_count", "files") for name in FACTS]
    return counts[0].unionByName(counts[1])
