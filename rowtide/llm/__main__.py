from rowtide.cli import discover_jobs, main
from rowtide.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
