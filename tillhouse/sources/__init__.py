"""Sources and sinks: workbooks, Parquet tables and relational databases."""
