"""Table sources and sinks: the raw-table catalog, stage tables and reports."""
