"""Reference SQL (DuckDB dialect) for every query whose result SQL can state.

The ``*_SQL`` constants live beside the code they describe, in the
``reference_sql`` module of each package; this module gathers them by query
name. The SQL reads views named after the input tables: yellow_trips,
green_trips, vehicle_emissions and trip_files.
"""

from __future__ import annotations

from tripcarbon.operators import reference_sql as operators_sql
from tripcarbon.plans import reference_sql as plans_sql
from tripcarbon.sources import reference_sql as sources_sql


def _gather() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (operators_sql, plans_sql, sources_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


REFERENCE_SQL: dict[str, str] = _gather()
