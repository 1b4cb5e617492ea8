"""DuckDB reference queries that define each job's expected output. Only the tests run them."""

from pathlib import Path


def result_statements() -> dict[str, str]:
    """Load each ``<job>.sql`` reference query in this package, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*.sql"))
    return {path.stem: path.read_text("utf-8") for path in files}
