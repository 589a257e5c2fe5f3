"""Entry point for running the corpus CLI with ``python -m driftgauge.llm`` or ``spark-submit``."""

from driftgauge.llm.cli import main

if __name__ == "__main__":
    main()
