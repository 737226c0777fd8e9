"""CLI entry point for ``python -m caseflow`` and ``spark-submit caseflow/__main__.py``."""

from caseflow.cli import main

if __name__ == "__main__":
    main()
