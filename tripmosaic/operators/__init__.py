"""Relational operators that take and return DataFrames, independent of storage paths."""
