"""Shipping jobs: delivery times, packet tracking, and delayed or lost packets."""
