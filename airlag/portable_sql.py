"""Reference SQL queries that define each job's expected output.

The `.sql` file next to a job is written in the DuckDB dialect, against views named after the input
tables. Tests compare each job's output with its query. `${name}` includes another file as a subquery.
"""

from pathlib import Path
from string import Template

PACKAGE_FOLDER = Path(__file__).parent


def expand_placeholders(query: str) -> str:
    """Replace each `${name}` placeholder with the named query, in parentheses."""
    template = Template(query)
    return template.safe_substitute(
        {name: f"(\n{load(name)})" for name in template.get_identifiers()}
    )


def load(name: str) -> str:
    """Load `<name>.sql` from anywhere in the package and expand its placeholders."""
    (path,) = PACKAGE_FOLDER.rglob(f"{name}.sql")
    return expand_placeholders(path.read_text(encoding="utf-8"))
