import numpy as np
import pyarrow as pa
import pytest

from lanewatch.llm.packed import MAX_ADDRESSES, PACKED_BLOCK_SCHEMA, BucketRouter, relay


def test_fan_out_is_capped_regardless_of_bucket_count():
    bucket_ids = np.arange(0, 2**25, 2**9)
    batch = BucketRouter.to(2**25).send(bucket_ids[None], bucket_ids)
    assert len(batch) == MAX_ADDRESSES and sum(batch["count"].to_pylist()) == len(
        bucket_ids
    )
    assert BucketRouter.to(MAX_ADDRESSES).span == 1


def test_relay_flushes_when_buffer_is_full():
    blocks = (np.array([[index] * 4, [5, 6, 5, 6]]) for index in range(5))
    flushed = [
        batch.select(["bucket", "count"]).to_pydict() for batch in relay(blocks, room=8)
    ]
    assert flushed == [{"bucket": [5, 6], "count": [count] * 2} for count in (4, 4, 2)]


@pytest.mark.parametrize("span", [1, 4])
def test_routes_each_record_to_its_bucket(spark, relayed, span):
    router = BucketRouter(buckets=11, span=span)
    records = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 600))
    batches = [
        router.send(block, block[1] % router.buckets)
        for block in np.split(records, 3, axis=1)
    ]

    def collect_bucket(blocks):
        yield pa.record_batch({"records": [sorted(np.hstack(list(blocks)).T.tolist())]})

    packed_blocks = spark.createDataFrame(
        pa.Table.from_batches(batches), PACKED_BLOCK_SCHEMA
    )
    result = router.deliver(packed_blocks, collect_bucket, "records array<array<long>>")
    expected = (
        records[:, records[1] % router.buckets == bucket_id]
        for bucket_id in range(router.buckets)
    )
    assert sorted(row.records for row in result.collect()) == sorted(
        sorted(bucket_records.T.tolist()) for bucket_records in expected
    )
    assert result.rdd.getNumPartitions() == 4
