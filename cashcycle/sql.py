"""Reference SQL statements that define the expected query results.

Each ``.sql`` file is stored next to its query's code and targets DuckDB, using views named after
the input tables. The statements favour clarity over speed; the tests compare Spark's results
against them. A ``${name}`` placeholder inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the named statement, recursively expanding placeholders into subqueries."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
