"""Entry point for ``python -m wattlake`` and ``spark-submit``."""

import sys

from wattlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
