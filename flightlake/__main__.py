"""CLI entry point for ``python -m flightlake`` and spark-submit."""

from flightlake.cli import main

if __name__ == "__main__":
    main()
