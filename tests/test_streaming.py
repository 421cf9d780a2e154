"""The streamed current ledger: equals the batch result, survives restarts and replays."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from grootboek.operators.ledger import current_ledger
from grootboek.plans import streams
from grootboek.schemas import LEDGER
from grootboek.sources import tables
from grootboek.streaming.current_ledger import read_current_ledger, run_until_caught_up, start_current_ledger_stream
from tests.compare import normalise
from tests.conftest import data_dir


def _row(tid, line, day, ts, batch, category):
    # Made-up ledger rows for the test.
    return (
        "l", tid, line, dt.date(2026, 1, day), "Rabobank", "bc", "debet", f"Winkel {tid}",
        Decimal("10.00"), "Boodschappen", category, 1, ts, batch,
    )


T1, T2, T0 = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1), dt.datetime(2025, 12, 1)


def _write(spark, rows, path):
    spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("overwrite").parquet(path)


def test_stream_restart_late_rows_and_replay(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    first = [_row("a", 0, 5, T1, "b1", "Supermarkt"), _row("b", 0, 6, T1, "b1", "Bakker")]
    _write(spark, first, os.path.join(log, "batch_id=b1"))
    run_until_caught_up(start_current_ledger_stream(spark, log, out, ckpt))
    # A revision splitting "a" into two lines, and a late, older version of "b".
    second = [_row("a", 0, 5, T2, "b2", "Supermarkt"), _row("a", 1, 5, T2, "b2", "Drogist")]
    late = [_row("b", 0, 6, T0, "b0", "Oud")]
    _write(spark, second, os.path.join(log, "batch_id=b2"))
    _write(spark, late, os.path.join(log, "batch_id=b0"))
    run_until_caught_up(start_current_ledger_stream(spark, log, out, ckpt))
    result = read_current_ledger(spark, out)
    expected = current_ledger(spark.createDataFrame(first + second + late, LEDGER))
    assert normalise(result.collect()) == normalise(expected.collect())
    # Forget the last commit, as after a crash: the last micro-batch is delivered again.
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_until_caught_up(start_current_ledger_stream(spark, log, out, ckpt))
    again = read_current_ledger(spark, out)
    assert normalise(again.collect()) == normalise(expected.collect())


def test_stream_over_the_whole_log_equals_batch(spark):
    d = data_dir("sf0.001")
    streamed = streams.current_ledger_stream(spark, d)
    batch = current_ledger(tables.ledger_log(spark, d))
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_lines_of_one_version_may_arrive_in_different_micro_batches(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    rows = [_row("a", 0, 5, T1, "b1", "Supermarkt"), _row("a", 1, 5, T1, "b1", "Drogist")]
    for k, row in enumerate(rows):
        _write(spark, [row], os.path.join(log, "batch_id=b1", f"file={k}"))
    results = []
    for files in (1, None):
        out, ckpt = (os.path.join(scratch_dir, f"{name}-{files}") for name in ("out", "ckpt"))
        run_until_caught_up(start_current_ledger_stream(spark, log, out, ckpt, max_files_per_trigger=files))
        results.append(normalise(read_current_ledger(spark, out).collect()))
    assert results[0] == results[1] == normalise(spark.createDataFrame(rows, LEDGER).collect())


def _each_file_at_once(spark, log, folder, rows, **options):
    for k, row in enumerate(rows):
        _write(spark, [row], os.path.join(log, f"file={k}"))
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    run_until_caught_up(start_current_ledger_stream(spark, log, out, ckpt, max_files_per_trigger=1, **options))
    return out, ckpt


def test_equal_rows_of_different_micro_batches_are_both_kept(spark, scratch_dir):
    rows = [_row("a", 0, 5, T1, "b1", "Supermarkt")] * 2 + [_row("b", 0, 5, T1, "b1", "Bakker")]
    out, _ = _each_file_at_once(spark, os.path.join(scratch_dir, "log"), scratch_dir, rows)
    assert normalise(read_current_ledger(spark, out).collect()) == normalise(spark.createDataFrame(rows, LEDGER).collect())


def test_readers_go_on_from_the_newest_complete_base(spark, scratch_dir):
    rows = [_row(t, 0, 5, ts, "b1", c) for t, ts, c in [("a", T1, "x"), ("b", T2, "x"), ("a", T2, "y"), ("b", T1, "old"), ("c", T1, "z")]]
    log = os.path.join(scratch_dir, "log")
    out, ckpt = _each_file_at_once(spark, log, scratch_dir, rows, compact_every=2)
    expected = normalise(current_ledger(spark.createDataFrame(rows, LEDGER)).collect())
    result = read_current_ledger(spark, out)
    assert normalise(result.collect()) == expected
    read = {os.path.basename(os.path.dirname(f)) for f in result.inputFiles()}
    assert len([n for n in read if n.startswith("base-")]) == 1 and "epoch=0" not in read
    # A base whose writing broke off has no completion mark and is passed over.
    newest = max(glob.glob(os.path.join(out, "base-*")), key=os.path.getmtime)
    os.rename(os.path.join(newest, "_SUCCESS"), os.path.join(scratch_dir, "mark"))
    assert normalise(read_current_ledger(spark, out).collect()) == expected
    # The stream goes on behind the base.
    _write(spark, [_row("d", 0, 5, T1, "b1", "new")], os.path.join(log, "file=9"))
    run_until_caught_up(start_current_ledger_stream(spark, log, out, ckpt, compact_every=2))
    assert len(normalise(read_current_ledger(spark, out).collect())) == len(expected) + 1
