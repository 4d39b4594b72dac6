"""CLI entry point. Run ``python -m lanewise``, or pass this file's path to ``spark-submit``."""

import sys

from lanewise.cli import main

sys.exit(main())
