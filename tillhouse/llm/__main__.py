"""``python -m tillhouse.llm JOB DATA_DIR`` runs one of the training-data jobs."""

from tillhouse.cli import discover_jobs, main

if __name__ == "__main__":
    main(jobs=discover_jobs(["llm"]))
