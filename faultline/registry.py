"""Registry of the named queries that run on a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from faultline.analytics import queries as analytics
from faultline.models import queries as models
from faultline.operators import queries as operators
from faultline.plans import queries as plans
from faultline.quality import queries as quality
from faultline.sources import queries as sources


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (sources, operators, plans, quality, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
