"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect

from tillbook.models import queries as models
from tillbook.operators import queries as steps
from tillbook.plans import queries as jobs
from tillbook.reports import queries as reports
from tillbook.streaming import queries as streams


def _discover_queries(*modules) -> dict:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = _discover_queries(steps, jobs, reports, streams, models)
STREAMS = _discover_queries(streams)
