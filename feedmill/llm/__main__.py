"""CLI entry point for the corpus jobs: ``python -m feedmill.llm list``, or ``run JOB DATA_DIR``."""

from feedmill.__main__ import main
from feedmill.jobs.catalog import get_module_jobs
from feedmill.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
