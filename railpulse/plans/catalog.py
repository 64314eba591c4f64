"""Registry of all runnable queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from railpulse.plans import (
    alerts,
    dashboard,
    history,
    maintenance,
    models,
    running,
    snapshots,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (dashboard, snapshots, history, running, alerts, models, maintenance)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
