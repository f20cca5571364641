import sys

from gaugehouse.cli import main

sys.exit(main())
