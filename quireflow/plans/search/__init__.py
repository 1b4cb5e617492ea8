"""Exports to the search index used by the dashboards."""
