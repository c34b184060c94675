"""Entry point for ``python -m webindex`` and ``spark-submit``."""

import sys

from webindex.cli import main

if __name__ == "__main__":
    sys.exit(main())
