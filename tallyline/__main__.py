"""CLI entry point for ``python -m tallyline`` and spark-submit."""

import sys

from tallyline.cli import main

sys.exit(main())
