"""Stream ingestion: every record lands exactly once, across restarts."""

import os
from datetime import datetime

from tillwright.schemas import TOPIC_RECORD_SCHEMA
from tillwright.sources.topic import decode_sale_values
from tillwright.streaming.ingest import BatchLog, batch_counts, ingest_sales_stream, read_landed, run_checkpointed

# Made-up topic records: a retry, a broken value and an empty one among them.
VALUES = [
    '{"timestamp": 1704544465103, "store_id": 1, "product_id": "AAA-001", "quantity_sold": 3, "revenue": 9.99}',
    '{"timestamp": 1704544465103, "store_id": 1, "product_id": "AAA-001", "quantity_sold": 3, "revenue": 9.99}',
    '{"timestamp": 1704544466000, "store_id": "STORE_ERROR", "product_id": "", "quantity_sold": 1}',
    '{"timestamp": 17045', "",
]


def _records(spark, values, first_offset):
    rows = [(None, v.encode(), "retail.sales", 0, first_offset + i, datetime(2024, 1, 1), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_ingest_lands_each_record_once(spark, scratch):
    topic = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "landed")
    checkpoint = os.path.join(scratch, "checkpoint")
    _records(spark, VALUES[:3], 0).write.parquet(os.path.join(topic, "part=0"))
    log = BatchLog()

    def run():
        q = ingest_sales_stream(spark, out, checkpoint, source="parquet", source_path=f"{topic}/part=*",
                                available_now=True, batch_log=log)
        run_checkpointed(q)

    run()
    run()  # a restart with nothing new lands nothing
    assert len(log.batches) == 1
    _records(spark, VALUES[3:], 3).write.parquet(os.path.join(topic, "part=1"))
    run()
    assert [n for _, n in log.batches] == [3, 2]

    landed = read_landed(spark, out)
    everything = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{topic}/part=*")
    assert _multiset(landed) == _multiset(decode_sale_values(everything))
    counts = {r.batch_id: r.row_count for r in batch_counts(spark, out).collect()}
    assert counts == {b: n for b, n in log.batches}


def test_lateness_profile_matches_brute_force(spark):
    from tillwright.plans.audits import lateness_profile

    # Made-up records: sale times relative to a fixed record time.
    sent = datetime(2024, 3, 1, 12, 0, 0)
    sent_ms = 1709294400000
    offsets = [5_000, 59_999, 60_000, 7_200_000, 90_000_000, 200_000_000, 2_000_000_000, 3_000_000_000, -10]
    values = [f'{{"timestamp": {sent_ms - o}, "store_id": 1}}' for o in offsets] + ["ping", ""]
    rows = [(None, v.encode(), "retail.sales", 0, i, sent, 0) for i, v in enumerate(values)]
    got = {r.lateness_band: r.records for r in lateness_profile(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).collect()}
    assert got == {"under 1 minute": 2, "1 minute to 1 hour": 1, "1 hour to 1 day": 1, "1 to 3 days": 2,
                   "3 to 30 days": 1, "over 30 days": 1, "early": 1, "unknown": 2}


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    from tillwright.schemas import SALE_MESSAGE_SCHEMA
    from tillwright.streaming.ingest import land_batch

    out = os.path.join(scratch, "replay")
    rows = [("1", 1, "A", 2, 3.5), (None, None, None, None, None)]
    batch = spark.createDataFrame(rows, SALE_MESSAGE_SCHEMA)
    assert land_batch(batch, 4, out) == 2
    assert land_batch(batch, 4, out) == 2  # the replay of batch 4
    assert land_batch(spark.createDataFrame([], SALE_MESSAGE_SCHEMA), 5, out) == 0
    assert read_landed(spark, out).count() == 2
    assert not os.path.exists(os.path.join(out, "batch_id=5"))


def test_encoded_messages_decode_back(spark):
    from decimal import Decimal

    from tillwright.sources.topic import encode_sale_messages

    # Made-up sale rows, one all null and one with a quote in the product code.
    rows = [(datetime(2024, 1, 1, 10, 0, 0, 123000), 7, 'AB"C-001', 3, Decimal("10.50")),
            (None, None, None, None, None), (datetime(2025, 3, 25), 1, "X", 1, Decimal("0.00"))]
    sales = spark.createDataFrame(rows, "sale_ts timestamp, store_id bigint, product_id string, "
                                        "quantity bigint, revenue decimal(18,2)")
    encoded = encode_sale_messages(sales)
    values = [r.value for r in encoded.collect()]
    assert values[1] == "{}"
    assert '"revenue":10.50' in values[0] and '"revenue":0.00' in values[2]
    decoded = decode_sale_values(encoded.select(encoded.value.cast("binary").alias("value"))).collect()
    back = [(r.timestamp, r.store_id, r.product_id, r.quantity_sold,
             None if r.revenue is None else Decimal(str(r.revenue)).quantize(Decimal("0.01"))) for r in decoded]
    assert back == [("1704103200123", 7, 'AB"C-001', 3, Decimal("10.50")), (None,) * 5,
                    ("1742860800000", 1, "X", 1, Decimal("0.00"))]


def test_a_failed_write_fails_the_query(spark, scratch):
    import pytest

    topic = os.path.join(scratch, "topic-fail")
    _records(spark, VALUES[:2], 0).write.parquet(os.path.join(topic, "part=0"))
    # The landing folder lies under a plain file, so every write to it fails.
    blocker = os.path.join(scratch, "not-a-folder")
    with open(blocker, "w") as f:
        f.write("x")
    q = ingest_sales_stream(spark, os.path.join(blocker, "landed"), os.path.join(scratch, "checkpoint-fail"),
                            source="parquet", source_path=f"{topic}/part=*", available_now=True)
    with pytest.raises(Exception):
        run_checkpointed(q)


def test_progress_reports_each_batch(spark, scratch):
    from tillwright.streaming.ingest import progress_counts

    topic = os.path.join(scratch, "topic-progress")
    _records(spark, VALUES, 0).write.parquet(os.path.join(topic, "part=0"))
    q = ingest_sales_stream(spark, os.path.join(scratch, "landed-progress"), os.path.join(scratch, "chk-progress"),
                            source="parquet", source_path=f"{topic}/part=*", available_now=True)
    run_checkpointed(q)
    assert [n for _, n in progress_counts(q) if n] == [len(VALUES)]


def test_a_backlog_lands_in_several_batches(spark, scratch):
    # Made-up records, one per file.
    source = f"{scratch}/backlog"
    record = "cast(null as binary) key, cast('{\"timestamp\": 1}' as binary) value, 't' topic, 0 partition, id offset, timestamp_seconds(id) timestamp, 0 timestampType"
    spark.sql(f"SELECT /*+ REPARTITION(3) */ {record} FROM range(6)").write.parquet(source)
    batches = BatchLog()
    query = ingest_sales_stream(spark, f"{scratch}/backlog-out", f"{scratch}/backlog-checkpoint", source="parquet", source_path=source,
                                options={"maxFilesPerTrigger": 1}, available_now=True, batch_log=batches)
    run_checkpointed(query)
    assert len(batches.batches) == 3 and sum(n for _, n in batches.batches) == 6
