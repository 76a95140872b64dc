"""Reference SQL specifications of the expected query results.

Each package keeps its specs in its `sql` directory. They run on DuckDB against the snapshot tables and are not
optimized for scale. The tests compare Spark job output with them. `$name` expands to a macro below or to another spec.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from stockferry.functions.text import WHITESPACE
from stockferry.sources.snapshot import RUN_TIME

SQL_MACROS = {
    "blanks": "("
    + " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    + ")",
    "blank_run": "'["
    + "".join(f"\\x{{{ord(character):x}}}" for character in WHITESPACE)
    + "]+'",
    "run_time": f"TIMESTAMP '{RUN_TIME}'",
    "audit": f"0::BIGINT AS version, TIMESTAMP '{RUN_TIME}' AS date_created, TIMESTAMP '{RUN_TIME}' AS last_updated",
}


def find_spec_files(*extra_roots: Path) -> dict[str, Path]:
    """Return the SQL spec files in this library's packages and in those under `extra_roots`, keyed by name."""
    return {
        file.stem: file
        for root in (Path(__file__).parent, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }


def render_sql_spec(name: str, *extra_roots: Path) -> str:
    """Render the named SQL spec, recursively expanding macros and references to other specs."""
    template = Template(find_spec_files(*extra_roots)[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            key: SQL_MACROS.get(key) or render_sql_spec(key, *extra_roots)
            for key in template.get_identifiers()
        }
    )
