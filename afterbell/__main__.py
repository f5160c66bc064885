"""Entry point for ``python -m afterbell`` and for ``spark-submit``."""

import sys

from afterbell.cli import main

sys.exit(main())
