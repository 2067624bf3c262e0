"""Entry point for ``python -m docktide`` and for ``spark-submit``."""

import sys

from docktide.cli import main

if __name__ == "__main__":
    sys.exit(main())
