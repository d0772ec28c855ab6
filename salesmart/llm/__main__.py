"""Run a corpus job, then show, save or validate its result."""

import sys

from salesmart.cli import main
from salesmart.llm import jobs
from salesmart.plans import discover_jobs

sys.exit(main(commands=discover_jobs(jobs), about=__doc__))
