import sys

from airshed.cli import main

sys.exit(main())
