"""File scans (JSON, CSV, zipped CSV, Parquet) and sinks."""
