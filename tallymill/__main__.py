"""CLI entry point for `python -m tallymill` and spark-submit."""

from tallymill.cli import main

if __name__ == "__main__":
    main()
