"""Retail sales and warranty analytics on Spark.

Reports, data-quality checks, fact builds, merges and streams over five
tables (categories, stores, products, sale_records, warranty_claims).  Each
query is a function of a Spark session and a table source that returns a
lazy DataFrame built from Spark's own operators.
"""

__version__ = "0.1.0"
