"""Writers for landing zone CSV files and plain, partitioned Parquet tables."""
