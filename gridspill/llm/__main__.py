"""CLI entry point for the corpus jobs: ``python -m gridspill.llm <job> --data-dir ...``."""

from gridspill.cli import main
from gridspill.llm import queries

main(modules=[queries])
