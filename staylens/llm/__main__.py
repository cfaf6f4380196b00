"""The command line of the corpus jobs: python -m staylens.llm JOB --data-dir FOLDER."""

from staylens.cli import discover_jobs, main
from staylens.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
