"""Storage layer: Parquet tables with declared schemas, on any file system that Spark can access."""
