"""Entry point for ``python -m subtrail`` and for ``spark-submit``."""

from subtrail.cli import main

if __name__ == "__main__":
    main()
