"""Command-line entry point: ``python -m tabfold.llm JOB --data-dir FOLDER [options]``."""

from tabfold.cli import main
from tabfold.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
