"""Reference DuckDB SQL statements that the tests use to verify query results.

Each file is named after its query. A ``{name}`` placeholder expands to the contents of
``name.sql``; files prefixed with an underscore are only used as subqueries in this way.
"""

import re
from importlib import resources


def build_statements() -> dict[str, str]:
    """Return the fully expanded reference SQL statements, keyed by query name."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }

    def render_template(name: str) -> str:
        return re.sub(
            r"\{(\w+)\}",
            lambda match: f"({render_template(match[1])})",
            templates[name],
        )

    return {
        name: render_template(name)
        for name in sorted(templates)
        if not name.startswith("_")
    }
