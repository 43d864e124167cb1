"""Entry point for ``python -m cartrank`` and ``spark-submit``."""

import sys

from cartrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
