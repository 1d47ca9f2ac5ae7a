import sys

from slipgauge.cli import main

sys.exit(main())
