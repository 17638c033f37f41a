"""Reading the source tables: declared schemas, Parquet extracts, JDBC databases, and the
once-per-refresh extract of the relations the board and cards need."""
