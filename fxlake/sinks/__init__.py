"""Where results go: catalogued Parquet tables, keyed merges and exports."""
