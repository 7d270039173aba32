"""Structured Streaming jobs over sale and claim loads.

Sale and claim rows arrive as files in ``loaded_at`` order.  Each job reads
them with ``readStream``, keeps its progress in a checkpoint folder, and
writes through ``foreachBatch`` sinks that are safe to replay: a micro-batch
that is run again after a failure changes nothing it had already written.

* Sales and claims are kept as logs of versions; each batch appends the
  versions that win over the stored ones, and readers choose one per id.
* Totals are logs of changes: a batch adds what its new versions count and
  takes away what the versions they replace had counted.

Stopping a job and starting it again with the same output folder resumes
from the saved progress.  Without a named output folder each call starts a
new, empty job under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import dimension_survivors
from storelens.operators.merge import VersionedTable, add_totals, read_totals
from storelens.sources import SCHEMAS, RetailTables, retail_tables, table_path
from storelens.sources.storage import output_path
from storelens.sources.tables import conform

SALE_TIES = ("sale_date", "store_id", "product_id", "quantity")
CLAIM_LATEST_TIES = ("repair_status", "claim_date", "sale_id")
CLAIM_FIRST_TIES = ("claim_date", "sale_id", "repair_status")
# Rows count for a sale day until midnight at the start of the day plus this many days.
LATENESS_DAYS = 4


def _stream_path(source: str, name: str, override: str | None) -> str:
    """A folder of load files, or the single stored table file given as a one-file glob."""
    if override:
        return override
    path = table_path(source, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, source: str, name: str, override: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` under its declared schema, which the files must have."""
    path = _stream_path(source, name, override)
    try:
        conform(spark.read.parquet(path), name)
    except AnalysisException as error:  # an empty landing folder has no schema yet
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, sink: Callable[[DataFrame, int], None],
                        checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _root(source) -> str:
    if isinstance(source, RetailTables):
        if source.root is None:
            raise ValueError("streams read table files; pass a folder of tables")
        return source.root
    return str(source)


def _sales(path: str) -> VersionedTable:
    return VersionedTable(path, SCHEMAS["sale_records"], "sale_id", SALE_TIES, keep="first")


def _claims(path: str, keep: str = "latest") -> VersionedTable:
    return VersionedTable(path, SCHEMAS["warranty_claims"], "claim_id",
                          CLAIM_LATEST_TIES if keep == "latest" else CLAIM_FIRST_TIES, keep)


def _follow(spark: SparkSession, root: str, name: str, table: VersionedTable, checkpoint: str,
            files: str | None, files_per_batch: int | None,
            then: Callable[[DataFrame, DataFrame, int], None] | None = None) -> DataFrame:
    """Merge the stream of table ``name`` into ``table`` and return its current rows.

    ``then`` gets the replaced rows, the new ones and the batch number.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        before, after = table.merge(batch, batch_id)
        if then:
            then(before, after, batch_id)

    run_until_caught_up(read_stream(spark, root, name, files, files_per_batch), sink, checkpoint)
    return table.rows(spark)


def stream_ingest_sales(spark: SparkSession, source: "str | RetailTables",
                        output: str | None = None, sales_input: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Ingest sale rows as a stream into an append-only table, one row per sale_id.

    The first arrival wins: earliest ``loaded_at``, then the smallest on
    (sale_date, store_id, product_id, quantity), NULL last.  Later copies
    and re-sent rows are dropped.
    """
    out = output_path(spark, "stream_ingest_sales", output)
    return _follow(spark, _root(source), "sale_records", _sales(f"{out}/sales"),
                   f"{out}/_checkpoints/sales", sales_input, files_per_batch)


def stream_upsert_claims(spark: SparkSession, source: "str | RetailTables",
                         output: str | None = None, claims_input: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep a claims table current from a stream: each claim_id shows its latest version.

    Ties on ``loaded_at`` go to the smallest (repair_status, claim_date,
    sale_id), NULL last; the result equals a batch merge of the same rows.
    """
    out = output_path(spark, "stream_upsert_claims", output)
    return _follow(spark, _root(source), "warranty_claims", _claims(f"{out}/claims"),
                   f"{out}/_checkpoints/claims", claims_input, files_per_batch)


def stream_daily_store_units(spark: SparkSession, source: "str | RetailTables",
                             output: str | None = None, sales_input: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Streaming units and sale rows per (store_id, sale_date) of first-arrival sales.

    A row counts only if it reached the warehouse before midnight at the
    start of its sale day plus four days.  That depends on the row alone, so a
    day's totals stay current until its deadline and are final from then on.
    """
    out = output_path(spark, "stream_daily_store_units", output)
    keys = T.StructType([f for f in SCHEMAS["sale_records"] if f.name in ("store_id", "sale_date")])
    values = ["units", "known", "sale_lines"]
    deadline = F.col("sale_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("sale_date").isNotNull() & (F.col("loaded_at") < deadline)).select(
            "store_id", "sale_date", F.coalesce("quantity", F.lit(0)).alias("units"),
            F.col("quantity").isNotNull().cast("int").alias("known"), F.lit(1).alias("sale_lines"))

    def then(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        add_totals(counted(before), counted(after), f"{out}/daily", keys.fieldNames(), values, batch_id)

    _follow(spark, _root(source), "sale_records", _sales(f"{out}/sales"), f"{out}/_checkpoints/sales",
            sales_input, files_per_batch, then)
    return (read_totals(spark, f"{out}/daily", keys, values).where("sale_lines > 0")
            .select("store_id", "sale_date", F.when(F.col("known") > 0, F.col("units")).alias("units"), "sale_lines"))


def stream_claims_by_status_month(spark: SparkSession, source: "str | RetailTables",
                                  output: str | None = None, claims_input: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of current claims per claim month (``yyyy-MM``) and status.

    Each batch takes back the count of every version it replaces, so a claim
    that moves from ``Pending`` to an outcome counts only under the outcome.
    """
    out = output_path(spark, "stream_claims_by_status_month", output)
    keys = T.StructType().add("claim_month", "string").add("repair_status", "string")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.select(F.date_format("claim_date", "yyyy-MM").alias("claim_month"), "repair_status",
                           F.lit(1).alias("claims"))

    def then(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        add_totals(counted(before), counted(after), f"{out}/counts", keys.fieldNames(), ["claims"], batch_id)

    _follow(spark, _root(source), "warranty_claims", _claims(f"{out}/claims"), f"{out}/_checkpoints/claims",
            claims_input, files_per_batch, then)
    return read_totals(spark, f"{out}/counts", keys, ["claims"]).where("claims <> 0")


def incremental_store_month_revenue(spark: SparkSession, source: "str | RetailTables",
                                    output: str | None = None, sales_input: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Monthly revenue and units per store, updated by each new load.

    Only rows loaded since the last successful run are read.  First-arrival
    sales are kept as units per store, month and product; prices join when the
    table is read, so a sale counts as soon as its product is known.  Rows
    without a date, a store or a known product are left out.  After any
    sequence of runs the table equals a full recomputation.
    """
    root = _root(source)
    t = retail_tables(spark, root)
    out = output_path(spark, "incremental_store_month_revenue", output)
    keys = (T.StructType().add("store_id", "long").add("sale_year", "integer").add("sale_month", "integer")
            .add("product_id", "long"))
    values = ["units", "known", "sale_lines"]

    def counted(rows: DataFrame) -> DataFrame:
        return rows.where("sale_date is not null and store_id is not null and product_id is not null").select(
            "store_id", F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"), "product_id",
            F.coalesce("quantity", F.lit(0)).alias("units"), F.col("quantity").isNotNull().cast("int").alias("known"),
            F.lit(1).alias("sale_lines"))

    def then(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        add_totals(counted(before), counted(after), f"{out}/months", keys.fieldNames(), values, batch_id)

    _follow(spark, root, "sale_records", _sales(f"{out}/sales"), f"{out}/_checkpoints/sales",
            sales_input, files_per_batch, then)
    products = dimension_survivors(t.products, "product_id").select("product_id", "price")
    units = F.when(F.col("known") > 0, F.col("units"))
    return (read_totals(spark, f"{out}/months", keys, values).where("sale_lines > 0").join(products, "product_id")
            .groupBy("store_id", "sale_year", "sale_month")
            .agg(F.sum(units * F.col("price")).cast("double").alias("revenue"), F.sum(units).alias("units")))


def stream_country_daily_claims(spark: SparkSession, source: "str | RetailTables",
                                output: str | None = None, sales_input: str | None = None,
                                claims_input: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Streaming count of claims per (country, claim_date), each claim id counted once.

    A claim's first arrival counts (earliest ``loaded_at``, then smallest on
    claim_date, sale_id, repair_status, NULL last).  Its country comes from
    the first-arrival version of its sale and one surviving store row per id,
    looked up when the counts are read, because claims can arrive before their
    sales.  Claims without a date are dropped; an unknown sale or store gives NULL.
    """
    root = _root(source)
    out = output_path(spark, "stream_country_daily_claims", output)
    keys = T.StructType().add("sale_id", "long").add("claim_date", "date")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.where("claim_date is not null").select("sale_id", "claim_date", F.lit(1).alias("claims"))

    def then(before: DataFrame, after: DataFrame, batch_id: int) -> None:
        add_totals(counted(before), counted(after), f"{out}/counts", keys.fieldNames(), ["claims"], batch_id)

    sales = _follow(spark, root, "sale_records", _sales(f"{out}/sales"), f"{out}/_checkpoints/sales",
                    sales_input, files_per_batch).select("sale_id", "store_id")
    _follow(spark, root, "warranty_claims", _claims(f"{out}/claims", keep="first"), f"{out}/_checkpoints/claims",
            claims_input, files_per_batch, then)
    stores = dimension_survivors(retail_tables(spark, root).stores, "store_id").select("store_id", "country")
    return (read_totals(spark, f"{out}/counts", keys, ["claims"]).join(sales, "sale_id", "left")
            .groupBy("store_id", "claim_date").agg(F.sum("claims").alias("claims")).join(stores, "store_id", "left")
            .groupBy("country", "claim_date").agg(F.sum("claims").alias("claims")).where("claims <> 0"))


_FIRST_SALES_SQL = """
fs AS (SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id
    ORDER BY loaded_at, sale_date NULLS LAST, store_id NULLS LAST, product_id NULLS LAST,
             quantity NULLS LAST) AS rn FROM sale_records) WHERE rn = 1)
"""

_LATEST_CLAIMS_SQL = """
lc AS (SELECT claim_id, claim_date, sale_id, repair_status, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id
    ORDER BY loaded_at DESC, repair_status NULLS LAST, claim_date NULLS LAST,
             sale_id NULLS LAST) AS rn FROM warranty_claims) WHERE rn = 1)
"""

STREAM_INGEST_SALES_SQL = "WITH " + _FIRST_SALES_SQL + "SELECT * FROM fs"

STREAM_UPSERT_CLAIMS_SQL = "WITH " + _LATEST_CLAIMS_SQL + "SELECT * FROM lc"

STREAM_DAILY_STORE_UNITS_SQL = "WITH " + _FIRST_SALES_SQL + """
SELECT store_id, sale_date, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sale_lines
FROM fs
WHERE sale_date IS NOT NULL AND loaded_at < CAST(sale_date AS TIMESTAMP) + INTERVAL 4 DAY
GROUP BY store_id, sale_date
"""

STREAM_CLAIMS_BY_STATUS_MONTH_SQL = "WITH " + _LATEST_CLAIMS_SQL + """
SELECT strftime(claim_date, '%Y-%m') AS claim_month, repair_status, count(*) AS claims
FROM lc GROUP BY 1, 2
"""

INCREMENTAL_STORE_MONTH_REVENUE_SQL = "WITH " + _FIRST_SALES_SQL + """,
pr AS (SELECT product_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY product_name NULLS LAST, category_id NULLS LAST, launch_date NULLS LAST,
             price NULLS LAST) AS rn FROM products) WHERE rn = 1)
SELECT fs.store_id, CAST(year(fs.sale_date) AS INTEGER) AS sale_year,
       CAST(month(fs.sale_date) AS INTEGER) AS sale_month,
       CAST(sum(fs.quantity * pr.price) AS DOUBLE) AS revenue,
       CAST(sum(fs.quantity) AS BIGINT) AS units
FROM fs JOIN pr ON fs.product_id = pr.product_id
WHERE fs.sale_date IS NOT NULL AND fs.store_id IS NOT NULL
GROUP BY 1, 2, 3
"""

STREAM_COUNTRY_DAILY_CLAIMS_SQL = "WITH " + _FIRST_SALES_SQL + """,
fc AS (SELECT claim_id, claim_date, sale_id FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id
    ORDER BY loaded_at, claim_date NULLS LAST, sale_id NULLS LAST,
             repair_status NULLS LAST) AS rn FROM warranty_claims) WHERE rn = 1),
st AS (SELECT store_id, country FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
    ORDER BY store_name NULLS LAST, country NULLS LAST) AS rn FROM stores) WHERE rn = 1)
SELECT st.country, fc.claim_date, count(*) AS claims
FROM fc LEFT JOIN fs ON fc.sale_id = fs.sale_id LEFT JOIN st ON fs.store_id = st.store_id
WHERE fc.claim_date IS NOT NULL
GROUP BY 1, 2
"""
