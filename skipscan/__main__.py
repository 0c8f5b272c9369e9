"""Entry point for ``python -m skipscan`` and for ``spark-submit``."""

import sys

from skipscan.cli import main

if __name__ == "__main__":
    sys.exit(main())
