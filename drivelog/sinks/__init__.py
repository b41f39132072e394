"""Sinks: sensor-table CSVs, per-log manifests, frame image files and example shards."""
