"""Storage layer: the Parquet warehouse, CSV outputs, scratch space and JDBC."""
