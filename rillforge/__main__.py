"""Entry point for ``python -m rillforge`` and ``spark-submit``."""

import sys

from rillforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
