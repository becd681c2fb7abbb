"""Output sinks: restart-safe Parquet tables, queue deletes and sends, and the console."""
