"""CLI entry point for ``python -m wagepanel`` and ``spark-submit``."""

import sys

from wagepanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
