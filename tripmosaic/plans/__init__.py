"""Jobs that read stored tables, apply operators, and write their results to a workspace."""
