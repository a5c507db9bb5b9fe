"""The streaming till equals the batch till, also across a restart and redelivered carts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from shopline.operators.checkout import checkout
from shopline.plans.checkout import checkout_batch
from shopline.plans.streaming import SUMMARY_COLUMNS, checkout_stream, run_checkout_stream
from shopline.sources.tables import load_tables
from shopline.streaming.checkout_stream import batches_between, read_feed
from shopline.streaming.till_traffic import TillTraffic


def test_stream_with_restart_equals_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    feed = pq.read_table(f"{folder}/checkout_request.parquet")
    n = feed.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    feed_dir, held = f"{scratch}/feed", f"{scratch}/held"
    os.makedirs(feed_dir)
    os.makedirs(held)
    pq.write_table(feed.slice(cuts[0], cuts[1]), f"{feed_dir}/part-0.parquet")
    pq.write_table(feed.slice(cuts[1], cuts[2] - cuts[1]), f"{feed_dir}/part-1.parquet")
    # A later file that repeats the end of the previous one: redelivered carts.
    pq.write_table(feed.slice(cuts[2] - 5, n - cuts[2] + 5), f"{held}/part-2.parquet")

    state = f"{scratch}/state"
    # Two batches per full snapshot: the run crosses a compaction and a restart.
    first = run_checkout_stream(spark, folder, state, feed_path=feed_dir, compact_every=2)
    partial = first.output("cart_summary").count()
    os.rename(f"{held}/part-2.parquet", f"{feed_dir}/part-2.parquet")
    second = run_checkout_stream(spark, folder, state, feed_path=feed_dir, compact_every=2)
    streamed = sorted(tuple(r) for r in second.output("cart_summary").select(*SUMMARY_COLUMNS).collect())

    t = load_tables(spark, folder)
    whole = checkout(t, t["checkout_request"])
    batch = sorted(tuple(r) for r in whole.carts.select(*SUMMARY_COLUMNS).collect())
    assert 0 < partial < len(batch)
    assert streamed == batch
    sale_ids = [r.sale_id for r in second.output("sale").collect()]
    assert len(sale_ids) == len(set(sale_ids))

    final = second.state()
    for name in ("store_inventory", "shopper", "loyalty_member"):
        got = sorted(tuple(r) for r in final[name].collect())
        want = sorted(tuple(r) for r in getattr(whole, name).collect())
        assert got == want, name
    assert os.path.isdir(f"{state}/state/1/_COMPLETE")


def test_only_batches_that_can_share_a_cart_are_read():
    applied = [(batch, batch * 10, batch * 10 + 9) for batch in range(100)]
    assert batches_between(applied, 1000, 1009) == []
    assert batches_between(applied, 989, 1009) == [98, 99]
    assert batches_between(applied, None, None) == []


def _feed_copy(data_root, scratch):
    """A folder with links to all stored tables but the feed, and the feed itself."""
    source, folder = f"{data_root}/sf0.001", f"{scratch}/tables"
    os.makedirs(folder)
    for name in os.listdir(source):
        if not name.startswith("checkout_request"):
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    return folder, pq.read_table(f"{source}/checkout_request.parquet")


def test_later_ids_in_older_files_lose_no_cart(spark, data_root, scratch):
    folder, feed = _feed_copy(data_root, scratch)
    half = feed.num_rows // 2
    os.makedirs(f"{folder}/checkout_request.parquet")
    for name, part, time in (("late", feed.slice(half), 1_000_000), ("early", feed.slice(0, half), 2_000_000)):
        path = f"{folder}/checkout_request.parquet/{name}.parquet"
        pq.write_table(part, path)
        os.utime(path, (time, time))
    got = {tuple(r) for r in checkout_stream(spark, folder).collect()}
    assert got == {tuple(r) for r in checkout_batch(spark, folder).select(*SUMMARY_COLUMNS).collect()}
    one_by_one = run_checkout_stream(spark, folder, f"{scratch}/single", files_per_batch=1)
    assert {r["cart_id"] for r in one_by_one.output("cart_summary").collect()} == {r[0] for r in got}


def test_absent_feed_gives_no_carts(spark, data_root, scratch):
    folder, _ = _feed_copy(data_root, scratch)
    result = checkout_stream(spark, folder)
    assert result.columns == SUMMARY_COLUMNS and result.count() == 0


def test_till_traffic_is_the_same_for_any_split_and_after_a_restart(spark, data_root, scratch):
    feed = pq.read_table(f"{data_root}/sf0.001/checkout_request.parquet")
    want = {}
    for cart in {c["cart_id"]: c for c in feed.to_pylist()}.values():
        own = want.setdefault((cart["store_id"], cart["ts"].replace(minute=0, second=0, microsecond=0)), [0, 0, 0])
        own[0] += 1
        own[1] += bool((cart["phone"] or "").strip())
        own[2] += sum(max(line["quantity"], 0) for line in cart["lines"])
    folder, n = f"{scratch}/feed", feed.num_rows
    os.makedirs(folder)
    totals = lambda traffic: {(r.store_id, r.hour): list(r[2:]) for r in traffic.totals().collect()}
    assert totals(TillTraffic(spark, f"{scratch}/state")) == {}
    # The second half comes first, and the last file repeats carts of both earlier ones.
    for i, (start, end) in enumerate([(n // 2, n), (0, n // 3), (n // 4, n * 2 // 3)]):
        pq.write_table(feed.slice(start, end - start), f"{folder}/part-{i}.parquet")
        if i != 0:
            TillTraffic(spark, f"{scratch}/state").run(read_feed(spark, folder, files_per_batch=1))
    assert totals(TillTraffic(spark, f"{scratch}/state")) == want
