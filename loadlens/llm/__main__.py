"""``python -m loadlens.llm JOB SOURCE`` runs one of the corpus jobs."""

import sys

from loadlens.catalog import get_package_jobs
from loadlens.cli import main

if __name__ == "__main__":
    sys.exit(main(jobs=get_package_jobs("llm")))
