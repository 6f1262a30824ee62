"""Independent DuckDB SQL implementations of the queries, used as references in tests."""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively inlining each ``${other}`` file as a subquery."""
    sql = (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
