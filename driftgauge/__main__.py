"""CLI entry point for ``python -m driftgauge`` and ``spark-submit``."""

from driftgauge.cli import main

if __name__ == "__main__":
    main()
