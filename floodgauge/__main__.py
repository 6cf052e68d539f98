"""CLI entry point for ``python -m floodgauge`` and ``spark-submit``."""

from floodgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
