"""Registry of all queries that run over a data folder, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tilltune.plans.crawls import queries as crawl_queries
from tilltune.plans.crawls import steps as crawl_steps
from tilltune.plans.marketplace import queries as marketplace_queries
from tilltune.plans.marketplace import steps as marketplace_steps
from tilltune.plans.playlists import queries as playlist_queries
from tilltune.plans.playlists import steps as playlist_steps
from tilltune.streaming import queries as stream_queries

Query = Callable[..., DataFrame]


def _collect_public_functions(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _collect_public_functions(
    marketplace_queries, crawl_queries, playlist_queries, stream_queries
)
STEPS = _collect_public_functions(marketplace_steps, crawl_steps, playlist_steps)
QUERIES = JOBS | STEPS


def has_parameter(query: Query, parameter: str) -> bool:
    """Return whether the query accepts a parameter, such as `out_dir` (output location) or `scope` (order filter)."""
    return parameter in inspect.signature(query).parameters
