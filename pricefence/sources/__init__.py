"""Scans of the input snapshots, declared schemas, shared folders and CSV sinks."""
