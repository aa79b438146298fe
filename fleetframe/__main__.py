"""CLI entry point for ``python -m fleetframe`` and spark-submit."""

from fleetframe.cli import main

if __name__ == "__main__":
    main()
