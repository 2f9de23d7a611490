"""``python -m snaplake``: run one job over a folder of tables (see :mod:`snaplake.cli`)."""

import sys

from snaplake.cli import main

sys.exit(main())
