"""CLI entry point. Run ``python -m sessionscore`` or pass this file to ``spark-submit``."""

import sys

from sessionscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
