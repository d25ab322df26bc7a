"""Thresholds of the routing rules, kept together in one object."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RouteConfig:
    """Parameters of the telemetry job.

    The defaults are the stream job's own: ids are remembered for five
    minutes, the watermark trails the greatest event time by 30 s plus
    1 ms, and a record is late when it is more than 45 s behind it.
    """

    ttl_ms: int = 300_000
    watermark_delay_ms: int = 30_000
    watermark_extra_ms: int = 1
    late_threshold_ms: int = 45_000
    idle_ms: int = 10_000
    tick_ms: int = 200
    epoch_ms: int = 3_000
    stats_every: int = 100
    # Groups of copies with more distinct arrivals than this are routed
    # through the distributed dedup path instead of an in-task fold.
    hot_group_rows: int = 256
    # Number of range partitions used by ordered scans; None means the
    # session's spark.sql.shuffle.partitions.
    scan_ranges: int | None = None
    dlq_advances_watermark: bool = False

    @property
    def watermark_lag_ms(self) -> int:
        """Distance between the greatest event time and the watermark."""
        return self.watermark_delay_ms + self.watermark_extra_ms

    def with_(self, **changes) -> "RouteConfig":
        return replace(self, **changes)


DEFAULT = RouteConfig()
