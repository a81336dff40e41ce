"""Registry of the tables, jobs, checks, reports and models that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartlake.ml import queries as ml
from cartlake.model import queries as model
from cartlake.plans import queries as plans
from cartlake.quality import queries as quality
from cartlake.reports import queries as reports

# Each query takes a SparkSession and a data directory; some also take ``lake_dir`` or ``cut_off``.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (model, plans, quality, reports, ml)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def accepts_parameter(query_name: str, parameter: str) -> bool:
    """Return whether the named query accepts ``parameter``."""
    return parameter in inspect.signature(QUERIES[query_name]).parameters


def catalog() -> str:
    """Return one line per query with its name and docstring."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {query.__doc__}" for name, query in QUERIES.items()
    )
