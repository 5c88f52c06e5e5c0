"""Registry of all queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mailwake.queries import (
    audience,
    audit,
    campaigns,
    contacts,
    engagement,
    estimates,
    events,
    extracts,
    feeds,
    forwards,
    landing,
    loads,
    predictions,
    streams,
    timing,
    volumes,
)

_MODULES = (
    *(landing, events, forwards, loads, contacts, feeds, extracts, audit, streams),
    *(engagement, volumes, campaigns, timing, audience, estimates, predictions),
)


@dataclass(frozen=True)
class Query:
    """A query function, the first line of its docstring, and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


CATALOGUE = {
    name: Query(
        function,
        inspect.getdoc(function).splitlines()[0],
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
