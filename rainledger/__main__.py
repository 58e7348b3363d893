"""CLI entry point. Run with ``python -m rainledger`` or pass this file to ``spark-submit``."""

import sys

from rainledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
