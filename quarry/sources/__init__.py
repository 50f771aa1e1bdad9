"""Readers and writers: typed CSV, JSON, Parquet, partitioned writes, exports, compaction, HTTP fetch."""
