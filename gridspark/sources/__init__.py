"""Table definitions, the Parquet warehouse and readers for landed feed responses."""
