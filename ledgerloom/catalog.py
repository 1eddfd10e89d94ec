"""Registry of all jobs that take a session and a directory of tables, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.plans.audit import queries as audit
from ledgerloom.plans.estimates import queries as estimates
from ledgerloom.plans.graph import queries as graph
from ledgerloom.plans.history import queries as history
from ledgerloom.plans.ingest import queries as ingest
from ledgerloom.plans.mining import queries as mining
from ledgerloom.plans.models import queries as models
from ledgerloom.plans.spending import queries as spending
from ledgerloom.plans.steps import formats as format_steps
from ledgerloom.plans.steps import ingest as ingest_steps
from ledgerloom.plans.steps import monitor as monitor_steps
from ledgerloom.streaming import queries as streaming

_REPORT_MODULES = (
    ingest,
    streaming,
    mining,
    history,
    spending,
    audit,
    graph,
    estimates,
    models,
)
_STEP_MODULES = (ingest_steps, monitor_steps, format_steps)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_REPORT_MODULES, *_STEP_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
