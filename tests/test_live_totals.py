"""Hourly totals do not depend on the order of records, on batches or on restarts."""

import random
from datetime import datetime

from tillwright.schemas import TOPIC_RECORD_SCHEMA
from tillwright.streaming.ingest import read_messages, run_checkpointed
from tillwright.streaming.live_totals import hourly_totals, keep_totals, read_totals

# Made-up sale messages over three hours, with gaps, junk and a store that is not valid.
VALUES = [
    f'{{"timestamp": {1735689600000 + 700_000 * k}, "store_id": {k % 3}, "product_id": "AAA-00{k % 2}"'
    + (f', "quantity_sold": {k}, "revenue": {k}.125}}' if k % 4 else "}")
    for k in range(16)
] + ["", "ping", '{"timestamp": 1735689600000, "store_id": "STORE_ERROR", "product_id": "A"}', '{"timestamp": 1735689600000, "store_id": 1, "product_id": "None"}']


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_retries_and_restarts(spark, scratch):
    topic, report, checkpoint = (f"{scratch}/live-{name}" for name in ("topic", "report", "checkpoint"))

    def publish(part, values):
        rows = [(None, v.encode(), "retail.sales", part, k, datetime(2025, 1, 1), 0) for k, v in enumerate(values)]
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(f"{topic}/part={part}")

    def run():
        records = read_messages(spark, "parquet", f"{topic}/part=*", {"maxFilesPerTrigger": 1})
        run_checkpointed(keep_totals(records, report, checkpoint, available_now=True))

    shuffled = VALUES * 2
    random.Random(1).shuffle(shuffled)
    publish(0, shuffled[:9])
    publish(1, shuffled[9:20])
    run()
    run()  # nothing new
    publish(2, shuffled[20:])  # retries of earlier sales among them
    run()
    once = spark.createDataFrame([(v.encode(),) for v in VALUES], "value binary")
    found = _rows(read_totals(spark, report))
    assert found == _rows(hourly_totals(once)) and sum(r[2] for r in found) == 16
    # Revenue is rounded half up per sale: 1.125 counts as 1.13.
    assert {float(r[4]) % 1 for r in found if r[3] == 1 and r[2] == 1} <= {0.13}


def test_a_batch_run_again_replaces_its_totals(spark, scratch):
    path = f"{scratch}/live-replay"
    first = hourly_totals(spark.createDataFrame([(v.encode(),) for v in VALUES[:8]], "value binary"))
    for _ in range(2):
        first.write.mode("overwrite").parquet(f"{path}/batch_id=0")
    assert _rows(read_totals(spark, path)) == _rows(first)
