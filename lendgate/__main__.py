"""Entry point for ``python -m lendgate`` and ``spark-submit``."""

from lendgate.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
