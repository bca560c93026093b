"""Query discovery by name for the CLI."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lakeproducts.queries import (
    builds,
    insights,
    products,
    quality,
    register,
    report,
    streams,
    works,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (works, register, products, builds, report, quality, insights, streams)


def find_queries(modules: Iterable[ModuleType] = MODULES) -> dict[str, Query]:
    """Index by name the functions in `modules` whose first parameters are `spark, data_dir`."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
