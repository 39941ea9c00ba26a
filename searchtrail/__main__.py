import sys

from searchtrail.cli import main

sys.exit(main())
