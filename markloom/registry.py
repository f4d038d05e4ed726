"""Registry of the queries that run on a directory of Parquet tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from markloom.audits import queries as audits
from markloom.jobs import queries as jobs
from markloom.models import queries as models
from markloom.plans import queries as plans
from markloom.reports import queries as reports
from markloom.streaming import queries as streaming
from markloom.uploads import queries as uploads

Query = Callable[..., DataFrame]


def _public_functions(module: ModuleType) -> dict[str, Query]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


QUERIES_BY_TOPIC = {
    "grading": _public_functions(plans),
    "audits": _public_functions(audits),
    "reports": _public_functions(reports),
    "uploads": _public_functions(uploads),
    "models": _public_functions(models),
    "jobs": _public_functions(jobs),
    "streams": _public_functions(streaming),
}
QUERIES = {
    name: query
    for queries in QUERIES_BY_TOPIC.values()
    for name, query in queries.items()
}


def writes_output(query: Query) -> bool:
    """Return whether the query accepts an ``output`` directory to write its own tables to."""
    return "output" in inspect.signature(query).parameters
