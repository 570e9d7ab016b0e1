"""Incremental table updates from landing files, with exactly-once semantics across restarts.

These streams use no watermarks. Source rows can arrive months late or have mistyped dates years in
the future, so any watermark would drop valid sales. State is kept in RocksDB instead, off the
executor heap.
"""
