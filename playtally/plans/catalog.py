"""Plan discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import (
    cleaning,
    games,
    live,
    metrics,
    players,
    predictions,
    quality,
    tables,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all public functions in the plan packages that accept `data_dir`, keyed by name."""
    return {
        name: func
        for package in (
            cleaning,
            quality,
            metrics,
            tables,
            live,
            players,
            games,
            predictions,
        )
        for name, func in vars(package).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(func).parameters
    }
