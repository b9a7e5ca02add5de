"""Entry point for ``python -m gridmart`` and ``spark-submit``."""

import sys

from gridmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
