"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickrank.queries import (
    bias,
    evaluation,
    features,
    logs,
    slates,
    streams,
    training,
)


class Query(NamedTuple):
    """A query function taking (spark, data_dir), and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (logs, bias, features, training, evaluation, slates, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
