"""CLI for the corpus jobs: ``python -m ledgerwood.llm JOB DATA_DIR [options]``."""

from ledgerwood.cli import main
from ledgerwood.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], program="ledgerwood.llm")
