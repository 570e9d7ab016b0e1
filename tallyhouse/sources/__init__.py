"""Data sources and sinks: CSV feeds, snapshots, line archives and stored tables."""
