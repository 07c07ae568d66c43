"""relform: turn messy flat tables into clean, validated relational models with Spark.

The library ingests spreadsheet extracts or Parquet staging tables, cleans
values, splits the rows into dimension and fact tables with deterministic
keys, checks key, NULL, length and range constraints, reloads catalog or
JDBC targets idempotently and verifies the result.  Everything runs as
DataFrame / Spark SQL plans; Python only decodes workbook files.
"""

__version__ = "0.1.0"
