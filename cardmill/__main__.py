"""Entry point for ``python -m cardmill`` and application file for ``spark-submit``."""

import sys

from cardmill.cli import main

sys.exit(main())
