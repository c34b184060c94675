"""Entry point for ``python -m webindex.llm`` and ``spark-submit``."""

import sys

from webindex.llm.cli import main
from webindex.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(QUERIES))
