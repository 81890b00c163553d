"""Registry of the built-in queries by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Subpackages that expose a `queries` module.
TOPICS = (
    "layers",
    "quality",
    "traffic",
    "pricing",
    "campaigns",
    "journeys",
    "attribution",
    "models",
    "plans",
    "streaming",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a topic's query functions keyed by name, in definition order."""
    module = import_module(f"touchledger.{topic}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
