"""Registry of the queries that run on a directory of raw tables, indexed by subject and name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cardlens.plans.billing import queries as billing
from cardlens.plans.desk import queries as desk
from cardlens.plans.edits import queries as edits
from cardlens.plans.identity import queries as identity
from cardlens.plans.loading import queries as loading
from cardlens.plans.models import queries as models
from cardlens.plans.quality import queries as quality
from cardlens.plans.reports import queries as reports
from cardlens.plans.spending import queries as spending
from cardlens.streaming import queries as streaming

Query = Callable[..., DataFrame]

_MODULES = (
    loading,
    desk,
    reports,
    edits,
    billing,
    quality,
    spending,
    identity,
    models,
    streaming,
)


def _get_public_functions(module: ModuleType) -> dict[str, Query]:
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


SUBJECTS = {
    module.__name__.split(".")[-2]: _get_public_functions(module) for module in _MODULES
}
QUERIES = {
    name: query for queries in SUBJECTS.values() for name, query in queries.items()
}
