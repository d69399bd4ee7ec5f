import sys

from labtally.cli import main

sys.exit(main())
