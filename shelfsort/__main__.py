"""Entry point for ``python -m shelfsort`` and ``spark-submit``."""

import sys

from shelfsort.cli import main

if __name__ == "__main__":
    sys.exit(main())
