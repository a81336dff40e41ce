"""Data quality: raw table profiling, key and date integrity, freshness and control totals."""
