"""Run any corpus job from the command line: ``python -m martwright.llm <job> --source DIR [--output DIR]``."""

from martwright.cli import jobs_of, main
from martwright.llm import jobs

main(jobs=jobs_of(jobs))
