"""Long-running Structured Streaming jobs and utilities for orchestrating them."""
