"""Data sources and sinks: stores, snapshots, collector files, the feed and JDBC."""
