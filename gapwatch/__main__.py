"""Entry point for `python -m gapwatch` and for `spark-submit`."""

from gapwatch.cli import main

if __name__ == "__main__":
    main()
