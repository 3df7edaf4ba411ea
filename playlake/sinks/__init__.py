"""Writers: fully quoted CSV, partitioned Parquet, keyed layouts and JDBC export."""
