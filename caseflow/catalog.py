"""Registry of all queries over a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from caseflow.plans.daily import queries as daily
from caseflow.plans.features import queries as features
from caseflow.plans.ingest import queries as ingest
from caseflow.plans.maps import queries as maps
from caseflow.plans.quality import queries as quality
from caseflow.plans.reports import queries as reports
from caseflow.plans.training import queries as training
from caseflow.plans.workload import queries as workload
from caseflow.streaming import queries as streaming


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = collect_public_functions(
    daily, ingest, quality, reports, workload, maps, features, training, streaming
)
