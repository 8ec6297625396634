"""``python -m formbook.llm JOB DATA_DIR [options]``"""

from formbook.cli import jobs_in, main
from formbook.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
