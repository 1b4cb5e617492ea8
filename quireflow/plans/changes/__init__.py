"""Change data capture (CDC) jobs for the book and customer tables."""
