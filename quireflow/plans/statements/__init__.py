"""Run user-defined SQL statements as streaming jobs."""
