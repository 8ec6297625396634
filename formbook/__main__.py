"""``python -m formbook JOB DATA_DIR [options]``"""

from formbook.cli import main

if __name__ == "__main__":
    main()
