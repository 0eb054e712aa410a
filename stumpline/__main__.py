"""Entry point for ``python -m stumpline``, also usable as the ``spark-submit`` application file."""

import sys

from stumpline.cli import main

if __name__ == "__main__":
    sys.exit(main())
