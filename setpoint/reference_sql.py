"""DuckDB reference SQL for the jobs whose result plain SQL can state.

The statements are the ``*_SQL`` constants of the ``plans.sql_*`` modules,
each beside the jobs it describes; the key is the job's name in lower case.
They run over views named after the league tables.
"""

from __future__ import annotations

import importlib
import pkgutil

import setpoint.plans as plans


def all_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if not info.name.startswith("sql_"):
            continue
        module = importlib.import_module(f"setpoint.plans.{info.name}")
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
