"""The six published analytics tables and the daily job that rebuilds them."""
