"""Command-line entry point for corpus jobs: `python -m marketvane.llm JOB DATA`."""

from marketvane.cli import main
from marketvane.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
