"""Incremental import of bank export files dropped into inbox folders.

Each bank has an inbox laid out as ``<inbox>/<ledger_id>/<export>.csv``. A
file stream per bank picks up new files (the streaming checkpoint remembers
which files were taken, so a file is imported once), and every micro-batch:

1. parses each file by its own header, with its name and ledger (from the
   folder); files without a needed column go to ``<work>/rejected_files``,
2. normalises them, sending bad rows to ``<work>/rejects/<bank>/epoch=<id>``,
3. stamps replay-stable ids and categorises the rows against the current
   ledger (without this batch's own earlier copy, if it is a replay),
4. appends them as log partition ``<bank>-<epoch>``, replacing that
   partition if the micro-batch is delivered again.

Rabobank files are imported before ASN files, so ASN rows already learn from
the Rabobank rows of the same run. Late files are simply imported when they
arrive and counted in their own months; nothing is dropped for lateness.
Moving imported files to an archive folder is optional (``archive_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grootboek.config import SOURCE_ASN, SOURCE_RABOBANK
from grootboek.operators import categorise as K
from grootboek.operators import ledger as L
from grootboek.schemas import LEDGER_COLUMNS, change_time
from grootboek.sources import banks, store
from grootboek.sources.files import named_files
from grootboek.streaming.current_ledger import run_until_caught_up

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def import_batch(
    rows: DataFrame,
    source: str,
    log_root: str,
    periods: DataFrame,
    batch_id: str,
    rejects_path: str,
    ts,
    history_year: int | None,
) -> None:
    """Normalise, categorise and append one micro-batch of export rows."""
    spark = rows.sparkSession
    normalised = banks.normalise_rabobank(rows) if source == SOURCE_RABOBANK else banks.normalise_asn(rows)
    store.write_side_output(normalised.rejects, rejects_path)
    stamped = banks.stamp_new(normalised.rows, source)
    log = store.read_log(spark, log_root).filter(F.col("batch_id") != F.lit(batch_id))
    history = L.current_ledger(log)
    if history_year is not None:
        history = L.year_slice(history, history_year)
    lines = K.categorise(stamped, history, periods)
    out = lines.withColumn("ts_changed", change_time(ts)).withColumn("batch_id", F.lit(batch_id))
    store.append_batch(out.select(*LEDGER_COLUMNS), log_root, batch_id)


def _start(
    spark: SparkSession,
    source: str,
    inbox: str,
    log_root: str,
    periods: DataFrame,
    work: str,
    ts,
    history_year: int | None,
    archive_dir: str | None,
) -> StreamingQuery:
    tag = "rabobank" if source == SOURCE_RABOBANK else "asn"
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    stream = reader.load(f"{inbox.rstrip('/')}/*/")

    def each(batch: DataFrame, epoch_id: int) -> None:
        files = named_files(batch, F.element_at(F.split("path", "/"), -2))
        if source == SOURCE_RABOBANK:
            read = banks.rabobank_file_rows(files)
            rows = read.rows
            store.write_side_output(
                read.rejected_files, f"{work.rstrip('/')}/rejected_files/{tag}/epoch={epoch_id}"
            )
        else:
            rows = banks.asn_file_rows(files)
        import_batch(
            rows, source, log_root, periods, f"{tag}-{epoch_id}",
            f"{work.rstrip('/')}/rejects/{tag}/epoch={epoch_id}", ts, history_year,
        )

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoints/{tag}")
        .trigger(availableNow=True)
        .start()
    )


def ingest_inboxes(
    spark: SparkSession,
    rabobank_inbox: str,
    asn_inbox: str,
    log_root: str,
    periods: DataFrame,
    work: str,
    ts,
    history_year: int | None = None,
    archive_dir: str | None = None,
) -> None:
    """Import every waiting file of both inboxes, Rabobank first, and stop."""
    for source, inbox in ((SOURCE_RABOBANK, rabobank_inbox), (SOURCE_ASN, asn_inbox)):
        archive = f"{archive_dir.rstrip('/')}/{source}" if archive_dir else None
        run_until_caught_up(_start(spark, source, inbox, log_root, periods, work, ts, history_year, archive))
