"""`python -m shelfwork.llm` runs the corpus reports from the command line."""

from shelfwork import cli
from shelfwork.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(queries))
