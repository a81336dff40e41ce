"""Data sources and storage: exports, the source database and the lake."""
