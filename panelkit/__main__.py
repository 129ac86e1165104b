import sys

from panelkit.cli import main

sys.exit(main())
