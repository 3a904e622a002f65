"""Entry point for ``python -m tickwright`` and for ``spark-submit``."""

import sys

from tickwright.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
