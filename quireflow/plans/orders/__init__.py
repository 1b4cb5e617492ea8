"""Jobs that enrich, assemble, track and validate orders."""
