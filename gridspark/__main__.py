"""Entry point for ``python -m gridspark`` and ``spark-submit``."""

from gridspark.cli import main

if __name__ == "__main__":
    main()
