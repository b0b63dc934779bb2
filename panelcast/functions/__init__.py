"""Column expressions: wall-clock time handling and forecast-error metrics."""

from panelcast.functions import metrics, time

__all__ = ["metrics", "time"]
