"""Readers for the raw telemetry log and the job's side tables."""

from fleetstream.sources.tables import (read_fault_log, read_offset_commits, read_raw_log,
                                        read_sink_writes, read_stored_events, stream_raw_log,
                                        table_path)

__all__ = ["read_raw_log", "stream_raw_log", "read_stored_events", "read_fault_log",
           "read_offset_commits", "read_sink_writes", "table_path"]
