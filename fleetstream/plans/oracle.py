"""Check SQL per report name, for reports that plain SQL states exactly.

The SQL is DuckDB's dialect over the data folder's tables registered as
views under their own names.  Reports that depend on routing are checked
against a sequential model in the tests instead, because the routing fold
has no direct SQL form.
"""

from fleetstream.operators import audits

ORACLE_SQL = {
    "read_raw_log": audits.RAW_LOG_POSITIONS_SQL,
    "redelivered_positions": audits.REDELIVERED_POSITIONS_SQL,
    "offset_gap_audit": audits.OFFSET_GAP_AUDIT_SQL,
    "idle_partitions": audits.IDLE_PARTITIONS_SQL,
    "top_vehicles": audits.TOP_KEYS_SQL,
    "resume_offsets": audits.RESUME_OFFSETS_SQL,
    "sink_latency": audits.SINK_LATENCY_SQL,
    "sink_retry_audit": audits.SINK_RETRY_AUDIT_SQL,
    "store_profile": audits.STORE_PROFILE_SQL,
}
