"""Run a job from the command line: ``python -m understudy --help``."""

from understudy.cli import main

main()
