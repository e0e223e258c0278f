"""Entry point for `python -m plumbline` and spark-submit."""

import sys

from plumbline.cli import main

if __name__ == "__main__":
    sys.exit(main())
