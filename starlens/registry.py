"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starlens.models import queries as models
from starlens.network import queries as network
from starlens.plans import queries as plans
from starlens.quality import queries as quality
from starlens.reports import queries as reports
from starlens.streaming import queries as streaming

# The public functions of the `queries` modules. Each takes a SparkSession and a data location.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, reports, network, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
