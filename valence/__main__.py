"""Entry point for ``python -m valence`` and ``spark-submit``."""

import sys

from valence.cli import main

if __name__ == "__main__":
    sys.exit(main())
