"""``python -m stumpline.queries``."""

from stumpline.queries.catalog import main

if __name__ == "__main__":
    main()
