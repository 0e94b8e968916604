"""Reference SQL that defines each job's expected output under the default settings.

The files in each package's `sql` folder implement the same logic as the Spark code, favouring clarity
over scalability. The tests run them on DuckDB over the source tables and compare the results. A
directive such as `-- uses: sales, current_event_log as event_log` includes other definitions as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Return the query in `<name>.sql` with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = [
        f"{alias or dependency} AS (\n{load_sql_definition(dependency)})"
        for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dependency, alias in re.findall(r"(\w+)(?: as (\w+))?", directive)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
