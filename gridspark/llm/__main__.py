"""CLI entry point exposing the corpus queries as subcommands: ``python -m gridspark.llm --help``."""

from gridspark.cli import main
from gridspark.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
