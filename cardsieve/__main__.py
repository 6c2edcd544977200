"""Entry point for ``python -m cardsieve`` and ``spark-submit``."""

import sys

from cardsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
