"""Storage for job output: shared directories and Parquet tables with atomic commits."""
