import sys

from eventide.cli import main

sys.exit(main())
