import sys

from rxgradient.cli import main

sys.exit(main())
