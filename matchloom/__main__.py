import sys

from matchloom.cli import main

sys.exit(main())
