"""Run a corpus job from the command line."""

from tablefit.cli import build_parser, main
from tablefit.jobs import discover_jobs
from tablefit.llm import jobs

PARSER = build_parser(discover_jobs([jobs]), ("documents", "labels", "benchmark"))

if __name__ == "__main__":
    main(parser=PARSER)
