"""Entry point for ``python -m shelfsight`` and ``spark-submit``."""

import sys

from shelfsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
