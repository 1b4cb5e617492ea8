"""Output sinks. Writes are idempotent per batch ID."""
