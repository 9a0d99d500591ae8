"""The corpus jobs on the command line: `python -m tallymill.llm <job> --input <folder> [--output <folder>]`."""

from tallymill import cli, llm
from tallymill.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.collect_jobs(jobs), package=llm)
