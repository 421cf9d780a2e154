"""The version log stored by transaction, so that the current ledger needs no shuffle.

All versions of a transaction lie in one bucket of a bucketed table. Resolving
versions then happens inside each bucket. New batches keep arriving in the log;
they are joined with the bucketed table when it is read, and only transactions
that they touch are resolved anew. Once the later batches have grown, write a
new bucketed table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grootboek.operators.ledger import TXN_KEY, current_ledger
from grootboek.sources import store


def write_by_transaction(log: DataFrame, name: str, buckets: int, path: str | None = None) -> str:
    """Write log rows as a new bucketed table and return its name, which begins with ``name``.

    A bucket is read by one task, so choose ``buckets`` to hold 100 to 200 MB
    each. ``path`` is the table's folder; by default it lies in the warehouse.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    # Dealt out by the same key first, every bucket is a single file.
    writer = log.repartition(buckets, *TXN_KEY).write.bucketBy(buckets, *TXN_KEY).sortBy(*TXN_KEY)
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return table


def current_with_later(stored: DataFrame, later: DataFrame) -> DataFrame:
    """The current ledger of the rows of a bucketed table and later log rows together.

    Later rows need not be newer: a late batch with an old change time doesn't
    replace a newer version. Ledger and transaction ids must not be null.
    """
    touched = later.select(*TXN_KEY).distinct()
    unchanged = current_ledger(stored.join(touched, TXN_KEY, "left_anti"))
    versions = stored.join(touched, TXN_KEY, "left_semi").select(*later.columns).unionByName(later)
    return unchanged.select(*later.columns).unionByName(current_ledger(versions))


def cluster_log(spark: SparkSession, log_root: str, name: str, buckets: int, path: str | None = None) -> str:
    """Write the log that ``store.append_batch`` keeps under ``log_root`` as a bucketed table and return its name."""
    number = store.last_commit(spark, log_root)
    return write_by_transaction(store.read_log(spark, log_root, number), f"{name}_{number}", buckets, path)


def read_current(spark: SparkSession, log_root: str, table: str) -> DataFrame:
    """The current ledger of the log under ``log_root``, most of it from a table that ``cluster_log`` wrote.

    Batches stored or replaced since then are read from the log.
    """
    before = store.committed(spark, log_root, int(table.split("_")[-2]))
    now = store.committed(spark, log_root)
    changed = [name for name, folder in now.items() if before.get(name) != folder]
    stored = spark.table(table)
    if not changed:
        return current_ledger(stored)
    replaced = [store.batch_of(name) for name in changed if name in before]
    if replaced:
        stored = stored.where(~F.col("batch_id").isin(replaced))
    return current_with_later(stored, store.read_parts(spark, log_root, now, changed))
