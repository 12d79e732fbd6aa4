"""Entry point for ``python -m cashcycle`` and ``spark-submit``."""

from cashcycle.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
