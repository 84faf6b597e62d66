"""Structured Streaming jobs that incrementally update output tables.

No job sets a watermark, so late rows are always processed and duplicates are detected regardless of
delay. State therefore grows without bound and is stored in RocksDB. The ``sql`` folder holds DuckDB
reference queries that define each table's contents once all input has arrived.
"""
