"""Table sources and sinks: declared schemas, Parquet and CSV I/O."""
