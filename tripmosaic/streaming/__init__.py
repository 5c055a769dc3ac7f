"""Structured Streaming jobs that process raw trip files from a landing directory."""
