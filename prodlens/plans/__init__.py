"""Jobs over the app's tables: each takes (spark, data_dir, **params) and
returns a DataFrame. Jobs with side outputs write them under ``out_dir``
(a fresh folder under the session's shared folder when not given)."""

from pathlib import Path as _Path

_HERE = _Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when one is shipped beside it.

    The SQL runs over views named like the app's tables and is used to test
    the Spark jobs against an independent formulation.
    """
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that ship reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
