"""Reference definitions of each job's output, written in plain DuckDB SQL over the input tables.

The queries in ``sql/`` favour readability over performance and share no code with the Spark jobs, which are
tested against them. A query can reference another as ``$name``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files("tripflow.plans") / "sql"


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a reference SQL definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a job's SQL, recursively inlining referenced definitions as subqueries."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"({load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
