"""CLI entry point. Run ``python -m erario`` or pass this file to ``spark-submit``."""

import sys

from erario.cli import main

if __name__ == "__main__":
    sys.exit(main())
