"""Sales reports by geography and by book."""
