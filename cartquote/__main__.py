"""Entry point for ``python -m cartquote`` and ``spark-submit``."""

import sys

from cartquote.cli import main

sys.exit(main())
