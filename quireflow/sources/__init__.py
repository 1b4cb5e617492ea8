"""Data sources and decoders that deserialize records into typed rows."""
