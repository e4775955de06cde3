import sys

from adoptlens.cli import main

sys.exit(main())
