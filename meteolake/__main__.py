"""Entry point for ``python -m meteolake`` and ``spark-submit``."""

import sys

from meteolake.cli import main

sys.exit(main())
