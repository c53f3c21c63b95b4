"""Run a job: `python -m shelfwork <job> ...`, or pass this file to spark-submit."""

from shelfwork.cli import main

if __name__ == "__main__":
    main()
