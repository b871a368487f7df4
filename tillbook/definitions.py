"""Reference SQL definitions (DuckDB dialect) that the tests compare Spark job results against.

Each definition is stored in the `sql` directory next to the code it specifies. A `{{name}}` placeholder
expands to another definition as a subquery.
"""

import re
from pathlib import Path


def load(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL definitions by name, expanding references to other definitions."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for root in search_dirs
        for file in root.rglob("*.sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_sql(match[1])})",
            templates[name],
        )

    return {name: render_sql(name) for name in templates}
