"""Data sources and sinks: raw files, persisted stage tables and shared scratch space."""
