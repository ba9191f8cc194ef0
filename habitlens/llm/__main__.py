"""CLI entry point: ``python -m habitlens.llm JOB --input DATA_DIR [--output DIR] [job options]``."""

from habitlens.cli import main
from habitlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
