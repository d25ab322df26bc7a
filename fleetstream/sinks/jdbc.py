"""Insert-if-absent into a relational table keyed by ``event_id``.

Spark's JDBC writer has no conflict clause, so rows go first to a staging
table (written by Spark in batches of ``batch_size`` rows per statement,
one task per partition; a failed task is retried by Spark and rewrites
its part of the staging table) and then one statement moves the rows
whose key is absent into the target, retried up to ``retries`` times.
Existing keys are never touched, so writing the same rows again changes
nothing.  ``payload_json`` is cast to the target's JSON type in that
statement.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from fleetstream import schema as S
from fleetstream.sinks.store import first_per_key

_MOVE = {
    "postgresql": ("INSERT INTO {target} ({cols}) SELECT {select} FROM {staging} "
                   "ON CONFLICT (event_id) DO NOTHING"),
    "generic": ("INSERT INTO {target} ({cols}) SELECT {select} FROM {staging} s "
                "WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.event_id = s.event_id)"),
}
_JSON_CAST = {"postgresql": "CAST(payload_json AS JSONB)", "generic": "payload_json"}


def move_statement(target: str, staging: str, dialect: str = "generic") -> str:
    """The SQL that copies absent keys from the staging table into the target."""
    cols = ", ".join(S.STORED_COLUMNS)
    select = ", ".join(_JSON_CAST[dialect] if c == "payload_json" else c
                       for c in S.STORED_COLUMNS)
    return _MOVE[dialect].format(target=target, staging=staging, cols=cols, select=select)


def write_if_absent(rows: DataFrame, url: str, target: str, properties: dict,
                    staging: str | None = None, batch_size: int = 50, retries: int = 3,
                    dialect: str = "generic") -> None:
    """Write one row per key into ``target`` unless the key is already there."""
    staging = staging or f"{target}_staging"
    batch = first_per_key(rows).select(*S.STORED_COLUMNS)
    (batch.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", staging).option("batchsize", str(batch_size))
     .option("truncate", "true").options(**properties).save())
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    statement = move_statement(target, staging, dialect)
    for attempt in range(1, retries + 1):
        conn = None
        try:
            conn = jvm.java.sql.DriverManager.getConnection(url, props)
            conn.setAutoCommit(False)
            conn.createStatement().executeUpdate(statement)
            conn.commit()
            return
        except Exception:
            if conn is not None:
                conn.rollback()
            if attempt == retries:
                raise
            time.sleep(2 ** attempt)
        finally:
            if conn is not None:
                conn.close()
