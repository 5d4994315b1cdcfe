"""Run a corpus job: ``python -m understudy.llm <job> <source> <target>``."""

from understudy.llm.cli import main

main()
