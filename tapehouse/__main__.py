"""Entry point for ``python -m tapehouse`` and for spark-submit."""

import sys

from tapehouse.cli import main

sys.exit(main())
