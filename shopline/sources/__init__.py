"""Table sources and sinks: schema-checked Parquet reads, writes and ad-hoc SQL."""
