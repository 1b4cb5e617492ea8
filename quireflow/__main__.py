"""CLI entry point for ``python -m quireflow`` and ``spark-submit``."""

from quireflow.cli import main

if __name__ == "__main__":
    main()
