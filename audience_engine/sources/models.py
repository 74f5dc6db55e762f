"""Dated model artefacts.

Models are saved as ``<root>/<name>/dt=<yyyy-MM-dd>`` with MLlib's own writers, and
loaded for the same day, for a day a fixed lag earlier, or for the latest day on or
before a given day.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import SparkSession

from audience_engine.sources.sinks import list_children


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str, dt: str) -> str:
        return os.path.join(self.root, name, f"dt={dt}")

    def save(self, model, name: str, dt: str) -> str:
        target = self.path(name, dt)
        model.write().overwrite().save(target)
        return target

    def dates(self, name: str) -> list[str]:
        out = []
        for child in list_children(self.spark, os.path.join(self.root, name)):
            if child.startswith("dt=") and list_children(self.spark, os.path.join(self.root, name, child)):
                out.append(child[3:])
        return sorted(out)

    def exists(self, name: str, dt: str) -> bool:
        return dt in self.dates(name)

    def load(self, loader, name: str, dt: str, lag_days: int = 0):
        """Load the model of ``dt`` minus ``lag_days`` with a loader class such as ``PipelineModel``."""
        day = shift_day(dt, -lag_days) if lag_days else dt
        return loader.load(self.path(name, day))

    def latest_on_or_before(self, name: str, dt: str) -> str | None:
        candidates = [d for d in self.dates(name) if d <= dt]
        return candidates[-1] if candidates else None


def shift_day(day: str, days: int, fmt: str = "%Y-%m-%d", out_fmt: str | None = None) -> str:
    """Calendar-day shift of one run date (a job parameter, not table data)."""
    value = _dt.datetime.strptime(day, fmt).date() + _dt.timedelta(days=days)
    return value.strftime(out_fmt or fmt)
