"""Output sinks: Parquet warehouse tables, relational databases and JSON files."""
