"""Models trained on the logs. Models with a cutoff train only on data strictly before it."""
