"""Sources and sinks: workbook files, staging Parquet, catalog and JDBC targets."""
