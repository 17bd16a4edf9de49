"""CLI entry point for ``python -m motivemap`` and ``spark-submit``."""

import sys

from motivemap.cli import main

if __name__ == "__main__":
    sys.exit(main())
