"""Corpus CLI entry point for ``python -m quireflow.llm`` and ``spark-submit``."""

from quireflow.llm.cli import main

if __name__ == "__main__":
    main()
