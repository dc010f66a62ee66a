"""Entry point for ``python -m aerostrata.llm`` and ``spark-submit``."""

from aerostrata.llm.cli import parse_args
from aerostrata.session import build_session

arguments = parse_args()
arguments.command(build_session().read.parquet(arguments.input), arguments)
