"""CLI entry point for ``python -m rackpulse`` and ``spark-submit``."""

import sys

from rackpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
