"""The analyses, as DataFrame-to-DataFrame transformations.

Beside the plan modules lie reference SQL files (DuckDB dialect), one per query
that can be stated in SQL. They read views named after the report tables and
say what a query returns, so the Spark plans can be checked against them on
small data. A file whose first line is ``-- with: <fragment>`` continues the
common table expressions of ``<fragment>.fragment.sql``. ``$name`` markers
stand for parameters.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from usagelens.config import DEFAULTS, Params

_HERE = Path(__file__).parent


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, dt.datetime):
        utc = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return f"TIMESTAMP '{utc.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (tuple, list)):
        return ", ".join(_literal(v) for v in value)
    return str(value)


def sql_text(name: str) -> str:
    """The raw reference SQL of the query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def render_sql(name: str, params: Params = DEFAULTS) -> str:
    """Reference SQL of ``name`` with its fragment prepended and parameters filled in."""
    text = sql_text(name)
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        fragment = first.split(":", 1)[1].strip()
        text = (_HERE / f"{fragment}.fragment.sql").read_text() + "\n" + text.split("\n", 1)[1]
    values = {f.name: _literal(getattr(params, f.name)) for f in params.__dataclass_fields__.values()}
    return Template(text).substitute(values)


def sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.name.endswith(".fragment.sql"))
