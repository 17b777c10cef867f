"""Entry point for ``python -m tradelake`` and ``spark-submit``."""

import sys

from tradelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
