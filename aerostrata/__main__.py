import sys

from aerostrata.cli import main

sys.exit(main())
