"""Job registry, built from the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from saldera.audit import queries as audit
from saldera.counterparties import queries as counterparties
from saldera.history import queries as history
from saldera.models import queries as models
from saldera.plans import queries as plans
from saldera.quality import queries as quality
from saldera.reports import queries as reports
from saldera.sources import queries as sources
from saldera.sources.tables import Source
from saldera.staging import queries as staging

JOBS: dict[str, Callable[[SparkSession, Source], DataFrame]] = {
    name: function
    for module in (
        sources,
        staging,
        reports,
        quality,
        plans,
        history,
        audit,
        counterparties,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
