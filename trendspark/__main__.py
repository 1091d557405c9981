"""Entry point for ``python -m trendspark`` and ``spark-submit``."""

from trendspark.cli import main

if __name__ == "__main__":
    main()
