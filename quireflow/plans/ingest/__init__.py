"""Ingestion jobs that parse incoming files and raw messages into typed records."""
