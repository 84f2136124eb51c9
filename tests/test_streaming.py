"""The order stream equals the batch computation, across a restart and from
stored offsets alone.  The order lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickwise.functions.orders import order_cost, order_is_valid
from clickwise.plans import streams
from clickwise.streaming import orders


def make_line(cost: str) -> str:
    fields = [f"f{i}" for i in range(20)]
    fields[14] = cost
    return ";".join(fields)


def feed_rows(start: int, n: int):
    costs = ["10.5", "null", "YH9", "-2", "", "7", "abc", " 3.25 "]
    t0 = dt.datetime(2025, 11, 24, 0, 59, 50)
    rows = []
    for i in range(start, start + n):
        line = make_line(costs[i % len(costs)]) if i % 11 else "short;line"
        rows.append((i, i % 3, i // 3, t0 + dt.timedelta(seconds=7 * i), line))
    return rows


def write_part(spark, folder: str, rows, name: str) -> None:
    """Write rows as one Parquet file named ``name`` directly in ``folder``."""
    staging = tempfile.mkdtemp(prefix="part-")
    out = os.path.join(staging, "rows")
    spark.createDataFrame(rows, orders.FEED_SCHEMA).coalesce(1).write.parquet(out)
    part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(out, part), os.path.join(folder, f"{name}.parquet"))


def batch_totals(spark, rows):
    df = spark.createDataFrame(rows, orders.FEED_SCHEMA)
    r = df.agg(F.count(F.lit(1)).alias("o"), F.count_if(order_is_valid("line")).alias("v"),
               F.coalesce(F.sum(order_cost("line")), F.lit(0.0)).alias("c")).first()
    return r["o"], r["v"], round(r["c"], 6)


def stream_totals(spark, store):
    r = orders.running_totals(spark, store).first()
    return r["total_orders"], r["total_valid_orders"], round(r["total_cost"], 6)


def test_restart_from_checkpoint_and_from_store(spark):
    work = tempfile.mkdtemp(prefix="orders-")
    src = os.path.join(work, "feed")
    first, second = feed_rows(0, 900), feed_rows(900, 700)
    write_part(spark, src, first, "part0")
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    orders.run_order_metrics(spark, src, store, ckpt)
    assert stream_totals(spark, store) == batch_totals(spark, first)

    # Restart with the same checkpoint after more messages arrive.
    feed_dir = os.path.join(work, "feed2")
    store2, ckpt2 = os.path.join(work, "store2"), os.path.join(work, "ckpt2")
    write_part(spark, feed_dir, first, "a")
    orders.run_order_metrics(spark, feed_dir, store2, ckpt2)
    write_part(spark, feed_dir, second, "b")
    orders.run_order_metrics(spark, feed_dir, store2, ckpt2)
    assert stream_totals(spark, store2) == batch_totals(spark, first + second)

    # A reader without its checkpoint resumes from the stored offsets.
    orders.run_order_metrics(spark, feed_dir, store2, os.path.join(work, "fresh_ckpt"))
    assert stream_totals(spark, store2) == batch_totals(spark, first + second)


def test_crash_in_the_first_batch_of_a_new_checkpoint_counts_nothing_twice(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="orders-")
    feed, store, fresh = (os.path.join(work, name) for name in ("feed", "store", "fresh"))
    first, second = feed_rows(0, 90), feed_rows(90, 60)
    write_part(spark, feed, first, "a")
    orders.run_order_metrics(spark, feed, store, os.path.join(work, "old"))
    write_part(spark, feed, second, "b")

    def crash(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken, pytest.raises(StreamingQueryException):
        broken.setattr(orders, "next_state", crash)
        orders.run_order_metrics(spark, feed, store, fresh)
    for _ in range(2):
        orders.run_order_metrics(spark, feed, store, fresh)
        assert stream_totals(spark, store) == batch_totals(spark, first + second)


def test_batch_replayed_after_its_commit_and_files_waiting(spark):
    work = tempfile.mkdtemp(prefix="orders-")
    feed, store, checkpoint = (os.path.join(work, name) for name in ("feed", "store", "checkpoint"))
    parts = [feed_rows(i * 40, 40) for i in range(3)]
    for i, rows in enumerate(parts[:2]):
        write_part(spark, feed, rows, f"part{i}")
    orders.run_order_metrics(spark, feed, store, checkpoint, max_files_per_trigger=1)
    # Without its mark in the checkpoint, the last batch is run again.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    write_part(spark, feed, parts[2], "part2")
    orders.run_order_metrics(spark, feed, store, checkpoint, max_files_per_trigger=1)
    assert stream_totals(spark, store) == batch_totals(spark, sum(parts, []))
    cells = {r["key"]: r["value"] for r in orders.batch_cells(spark, store).collect()}
    added = batch_totals(spark, parts[2])
    assert (cells["increase_order"], cells["increase_valid_order"], round(cells["increase_cost"], 6)) == added


def test_empty_store_has_zero_totals(spark, tmp_path):
    assert stream_totals(spark, str(tmp_path / "none")) == (0, 0, 0.0)
    assert orders.metric_cells(spark, str(tmp_path / "none")).count() == 3


def test_slices_and_hourly_snapshots_match_batch(spark):
    work = tempfile.mkdtemp(prefix="orders-")
    rows = feed_rows(0, 1200)
    write_part(spark, os.path.join(work, "feed"), rows, "only")
    store = os.path.join(work, "store")
    orders.run_order_metrics(spark, os.path.join(work, "feed"), store, os.path.join(work, "ckpt"))
    df = spark.createDataFrame(rows, orders.FEED_SCHEMA)
    want = {r[0]: r[1] for r in df.groupBy(F.window("arrived_at", "10 seconds").start).count().collect()}
    got = {r["window_start"]: r["orders"] for r in orders.slice_metrics(spark, store).collect()}
    assert got == want
    snaps = orders.hourly_snapshots(spark, store).orderBy("hour_key").collect()
    times = [r[3] for r in rows]
    for s in snaps:
        h = dt.datetime.strptime(s["hour_key"], "%Y%m%d%H")
        assert s["total_orders"] == sum(1 for t in times if t < h)
    assert snaps[0]["hour_key"] == "2025112401"


def test_each_order_line_lands_once_across_restarts(spark, tmp_path):
    feed, table, rejects, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "rejects", "checkpoint"))
    t0 = dt.datetime(2025, 11, 24)
    good, timed = make_line("10.5"), make_line("YH9").split(";")
    timed[2], timed[3], timed[11], timed[19] = "2025-11-24 01:02:03", "", "not a time", "1"
    first = [(1, 0, 0, t0, good), (2, 0, 1, t0, good), (3, 1, 0, t0, "short;line"), (4, 1, 1, t0, None)]
    second = [(5, 2, 0, t0, good), (6, 2, 1, t0, ";".join(timed)), (7, 0, 2, t0, good + ";more")]
    for name, rows in (("a", first), ("b", second), (None, [])):
        if name:
            write_part(spark, feed, rows, f"{name}.parquet")
        orders.land_orders(spark, feed, table, rejects, checkpoint)
    landed = spark.read.parquet(table).orderBy("offertype").collect()
    assert [(r.cost, r.offertype) for r in landed] == [(10.5, None), (None, 1)]
    assert spark.read.parquet(table).select(F.date_format("optdate", "HH:mm:ss")).where("optdate IS NOT NULL").first()[0] == "01:02:03"
    assert landed[1].prodname is None and landed[1].effdate is None and landed[1].phone_no == "f0"
    assert sorted(r.msg_id for r in spark.read.parquet(rejects).collect()) == [3, 4, 7]


def test_board_shows_totals_and_what_the_last_run_added(spark, tmp_path):
    feed, store = str(tmp_path / "feed"), str(tmp_path / "store")
    t0 = dt.datetime(2025, 11, 24)
    write_part(spark, feed, [(1, 0, 0, t0, make_line("10")), (2, 1, 0, t0, make_line("null"))], "a.parquet")
    orders.run_order_metrics(spark, feed, store, str(tmp_path / "c1"))
    write_part(spark, feed, [(3, 0, 1, t0, make_line("5"))], "b.parquet")
    orders.run_order_metrics(spark, feed, store, str(tmp_path / "c2"))
    totals = {"totalOrders": 3, "totalValidOrders": 2, "totalcost": 15, "orders_0": 2, "orders_1": 1}
    board = {r.key: r.value for r in orders.order_board(spark, store).collect()}
    assert board == totals | {"increase_order": 1, "increase_valid_order": 1, "increase_cost": 5}
    orders.run_order_metrics(spark, feed, store, str(tmp_path / "c3"))
    board = {r.key: r.value for r in orders.order_board(spark, store).collect()}
    assert board == totals | {"increase_order": 0, "increase_valid_order": 0, "increase_cost": 0}


def test_merged_batches_keep_the_store_small_and_survive_a_crash(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(orders, "MERGE_BATCHES", 3)
    feed, store, checkpoint = (str(tmp_path / name) for name in ("feed", "store", "checkpoint"))
    parts = [feed_rows(i * 20, 20) for i in range(16)]
    for i, rows in enumerate(parts[:14]):
        write_part(spark, feed, rows, f"part{i:02d}")
    merge, calls = orders.merge_batches, []

    def crash_once(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("lost")
        return merge(*args)

    monkeypatch.setattr(orders, "merge_batches", crash_once)
    with pytest.raises(StreamingQueryException):
        orders.run_order_metrics(spark, feed, store, checkpoint, max_files_per_trigger=1)
    orders.run_order_metrics(spark, feed, store, checkpoint, max_files_per_trigger=1)
    for i, rows in enumerate(parts[14:], 14):
        write_part(spark, feed, rows, f"part{i:02d}")
    orders.run_order_metrics(spark, feed, store, checkpoint, max_files_per_trigger=1)
    everything = sum(parts, [])
    assert stream_totals(spark, store) == batch_totals(spark, everything)
    assert orders.slice_metrics(spark, store).agg(F.sum("orders")).first()[0] == len(everything)
    assert len(calls) > 4 and len(os.listdir(store)) < 16


def feed_table(spark) -> tuple[str, list]:
    """A folder of tables whose order feed consists of two files, and the feed's rows."""
    base = os.path.join(tempfile.mkdtemp(prefix="orders-"), "tables")
    rows = feed_rows(0, 40)
    write_part(spark, os.path.join(base, "order_feed.parquet"), rows[:30], "part0")
    write_part(spark, os.path.join(base, "order_feed.parquet"), rows[30:], "part1")
    write_part(spark, base, feed_rows(100, 5), "other")
    return base, rows


def test_landing_a_feed_of_several_files(spark):
    base, rows = feed_table(spark)
    assert streams.landed_orders(spark, base).count() == len({r[4] for r in rows if r[4].count(";") == 19})


def test_parsing_a_feed_of_several_files(spark):
    base, rows = feed_table(spark)
    assert {r["msg_id"] for r in streams.parsed_orders(spark, base).collect()} == {r[0] for r in rows}
