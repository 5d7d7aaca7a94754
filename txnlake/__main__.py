import sys

from txnlake.cli import main

sys.exit(main())
