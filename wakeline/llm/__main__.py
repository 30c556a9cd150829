"""Command-line entry point: ``python -m wakeline.llm JOB DATA_DIR OUTPUT_DIR``."""

from wakeline.cli import main
from wakeline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
