"""CLI entry point for the corpus operators: ``python -m caseflow.llm``."""

from caseflow import cli
from caseflow.catalog import collect_public_functions
from caseflow.llm import jobs, queries

PARSER = cli.build_parser(
    {
        name.replace("_", "-"): job
        for name, job in collect_public_functions(jobs).items()
    },
    collect_public_functions(queries),
    program="python -m caseflow.llm",
    purpose="Spark jobs that turn documents into training data for language models.",
)

if __name__ == "__main__":
    cli.main(parser=PARSER)
