"""CLI entry point for `python -m chandlery` and `spark-submit`."""

from chandlery.cli import main

if __name__ == "__main__":
    main()
