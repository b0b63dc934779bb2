"""Which raw events count as demand.

An event is valid when its timestamp and key are present, the timestamp lies
in the half-open period ``[start, end)`` on the wall clock, and, when a key
range is given, the key lies in it with both ends included.  Validity is a
plain filter, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.time import check_hourly_period, ntz


@dataclass(frozen=True)
class EventRules:
    """Validity rules for one event feed.

    ``key_name`` names the key in the out-of-range reject reason.
    """

    ts_col: str
    key_col: str
    start: str = "2025-01-01 00:00:00"
    end: str = "2025-02-01 00:00:00"
    key_range: tuple[int, int] | None = None
    key_name: str = "key"

    def __post_init__(self):
        check_hourly_period(self.start, self.end)
        if self.key_range is not None and self.key_range[0] > self.key_range[1]:
            raise ValueError(f"empty key range {self.key_range}")

    def with_period(self, start, end) -> "EventRules":
        return replace(self, start=start, end=end)

    def in_period(self) -> Column:
        ts = F.col(self.ts_col)
        return (ts >= ntz(self.start)) & (ts < ntz(self.end))

    def in_key_range(self) -> Column:
        if self.key_range is None:
            return F.lit(True)
        lo, hi = self.key_range
        return F.col(self.key_col).between(F.lit(lo), F.lit(hi))

    def is_valid(self) -> Column:
        return (
            F.col(self.ts_col).isNotNull()
            & F.col(self.key_col).isNotNull()
            & self.in_period()
            & self.in_key_range()
        )

    def reject_reasons(self) -> list[str]:
        reasons = [f"missing_{self.ts_col}", f"missing_{self.key_col}", "outside_period"]
        if self.key_range is not None:
            reasons.append(f"{self.key_name}_out_of_range")
        return reasons

    def reject_reason(self) -> Column:
        """The first rule an event breaks, in a fixed order; NULL for valid events."""
        names = self.reject_reasons()
        reason = (
            F.when(F.col(self.ts_col).isNull(), F.lit(names[0]))
            .when(F.col(self.key_col).isNull(), F.lit(names[1]))
            .when(~self.in_period(), F.lit(names[2]))
        )
        if self.key_range is not None:
            reason = reason.when(~self.in_key_range(), F.lit(names[3]))
        return reason


TRIP_RULES = EventRules("pickup_ts", "pickup_zone", key_range=(1, 263), key_name="zone")
DISPATCH_RULES = EventRules("request_ts", "base_code", key_range=None, key_name="base")


def valid_events(events: DataFrame, rules: EventRules) -> DataFrame:
    """Keep valid events; repeated rows are kept as often as they occur."""
    return events.where(rules.is_valid())


def tag_rejects(events: DataFrame, rules: EventRules) -> DataFrame:
    """Add a ``reason`` column holding the first rule each event breaks (NULL if valid)."""
    return events.withColumn("reason", rules.reject_reason())
