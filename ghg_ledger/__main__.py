import sys

from ghg_ledger.cli import main

sys.exit(main())
