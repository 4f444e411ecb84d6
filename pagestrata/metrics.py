"""Aggregate metrics collected during a write, avoiding a separate pass over the data."""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

METRICS_TIMEOUT_SECONDS = 2.0


class ObservedDataFrame:
    """A DataFrame with named SQL aggregates attached. Write :attr:`rows`, then call :meth:`result`."""

    def __init__(self, rows: DataFrame, /, **metrics: str):
        self._metrics = [
            f"{aggregate} AS {name}" for name, aggregate in metrics.items()
        ]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *map(expr, self._metrics))

    def result(self, read_output: Callable[[], DataFrame]) -> dict[str, Any]:
        """Return the metric values by name.

        Spark reports them through its listener bus, which drops events under load. To avoid blocking
        indefinitely, they are recomputed from ``read_output()`` if they do not arrive before the timeout.
        """
        observed: list[dict[str, Any]] = []
        thread = threading.Thread(
            target=lambda: observed.append(self._observation.get), daemon=True
        )
        thread.start()
        thread.join(METRICS_TIMEOUT_SECONDS)
        return (
            observed[0]
            if observed
            else read_output().selectExpr(*self._metrics).first().asDict()
        )
