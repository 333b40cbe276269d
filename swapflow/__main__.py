"""CLI entry point for `python -m swapflow` and spark-submit."""

from swapflow.cli import main

if __name__ == "__main__":
    main()
