"""Reference SQL: DuckDB statements stating what the jobs return, kept as ``.sql`` files
beside the code that computes them and used by the tests as an independent check.

A file may include another as ``{{name}}`` (as a subquery) or ``{{name|key=value}}``, and
use ``{{key}}`` for a value passed that way.
"""

from __future__ import annotations

import pathlib
import re

_ROOT = pathlib.Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)(?:\|([^}]*))?\s*\}\}")


def _files() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def render(name: str, params: dict[str, str] | None = None, _files_cache: dict[str, str] | None = None,
           _stack: tuple[str, ...] = ()) -> str:
    """The SQL of ``name`` with every include expanded."""
    files = _files_cache if _files_cache is not None else _files()
    if name in _stack:
        raise ValueError(f"include cycle: {' -> '.join(_stack + (name,))}")
    params = params or {}

    def expand(m: re.Match) -> str:
        key, args = m.group(1), m.group(2)
        if key in params and args is None:
            return params[key]
        if key not in files:
            raise KeyError(key)
        sub = dict(kv.split("=", 1) for kv in args.split(",")) if args else {}
        return "\n" + render(key, sub, files, _stack + (name,)) + "\n"

    return _PLACEHOLDER.sub(expand, files[name])


def sql_names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(_files())


def reference_sql(names=None) -> dict[str, str]:
    """Rendered SQL by name (only ``names`` when given); helpers that need parameters are skipped."""
    files = _files()
    out = {}
    for n in (names if names is not None else files):
        if n not in files:
            continue
        try:
            out[n] = render(n, None, files)
        except KeyError:
            continue
    return out
