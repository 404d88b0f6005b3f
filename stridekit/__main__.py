import sys

from stridekit.cli import main

sys.exit(main())
