"""The five retail tables: declared schemas, validated loading and a lazy bundle.

Stores, categories and products are dimensions; ``sale_records`` and
``warranty_claims`` are the facts.  Every table is read under its declared
schema.  A file whose column is missing, or whose type cannot become the
declared type without loss, fails the load instead of turning values into
NULLs.  Nothing is filtered, cleaned or reordered on load: copies, NULLs and
dirty text reach the reports exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLE_NAMES = ("categories", "stores", "products", "sale_records", "warranty_claims")

SCHEMAS: dict[str, T.StructType] = {
    "categories": T.StructType([
        T.StructField("category_id", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]),
    "stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]),
    "sale_records": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "warranty_claims": T.StructType([
        T.StructField("claim_id", T.LongType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("repair_status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
}

# The first column of each table is its intended key.
KEY_COLUMNS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds an incompatible type."""


def _fits(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every stored value keeps its exact meaning as the declared type."""
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.IntegerType):
        return isinstance(stored, (T.ByteType, T.ShortType))
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.TimestampType)
    return False


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto table ``name``'s declared schema, or raise SchemaMismatch."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for f in declared.fields:
        if f.name not in stored:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if not _fits(stored[f.name], f.dataType):
            raise SchemaMismatch(
                f"{name}.{f.name}: stored as {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}")
        col = df[f.name]
        columns.append(col if stored[f.name] == f.dataType else col.cast(f.dataType).alias(f.name))
    return df.select(*columns)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema.

    Each read checks the stored types from the Parquet footers; the data
    itself is scanned later, with filters and column pruning pushed down by
    the optimizer.
    """
    return conform(spark.read.parquet(table_path(root, name)), name)


@dataclass
class RetailTables:
    """The five tables of one warehouse, loaded on first use."""

    spark: SparkSession
    root: str | None = None
    database: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    #: Whether both facts lie in the same buckets of ``sale_id``, so that they join as they are stored.
    bucketed: bool = False

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self.frames:
            if self.root is not None:
                self.frames[name] = read_table(self.spark, self.root, name)
            elif self.database is not None:
                self.frames[name] = conform(self.spark.table(f"{self.database}.{name}"), name)
            else:
                raise KeyError(f"no source for table {name}")
        return self.frames[name]

    def row_count(self, name: str) -> int:
        """Exact stored row count of a table, counted once per bundle.

        Used to prove a dimension small before it is broadcast.
        """
        if name not in self.counts:
            self.counts[name] = self.table(name).count()
        return self.counts[name]

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sale_records(self) -> DataFrame:
        return self.table("sale_records")

    @property
    def warranty_claims(self) -> DataFrame:
        return self.table("warranty_claims")

    @classmethod
    def from_rows(cls, spark: SparkSession, **rows: list) -> "RetailTables":
        """Build tables from Python rows; tables not given are empty."""
        frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
                  for name in SCHEMAS}
        return cls(spark, frames=frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "RetailTables":
        return cls(spark, frames={name: conform(df, name) for name, df in frames.items()})


def retail_tables(spark: SparkSession, source: "str | RetailTables") -> RetailTables:
    """Accept a directory of ``<table>.parquet`` files or an existing bundle."""
    if isinstance(source, RetailTables):
        return source
    return RetailTables(spark, root=str(source))


def register_database(spark: SparkSession, root: str, database: str = "retail") -> list[str]:
    """Expose the five tables of ``root`` as views in one catalog database.

    Each view reads the Parquet files with the declared column types, after
    the stored schema has been checked, so queries can use
    ``database.table`` names in SQL.  The database itself lives under the
    shared folder of ``spark.checkpoint.dir``.
    """
    from storelens.sources.storage import shared_dir

    location = f"{shared_dir(spark)}/storelens/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    created = []
    for name in TABLE_NAMES:
        conform(spark.read.parquet(table_path(root, name)), name)  # fail early
        cols = ", ".join(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in SCHEMAS[name].fields)
        path = table_path(root, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS "
                  f"SELECT {cols} FROM parquet.`{path}`")
        created.append(f"{database}.{name}")
    return created
