from __future__ import annotations

import pyarrow as pa

from parcelwise.llm.shards import ShardedCorpus
from parcelwise.llm.tasks import get_shuffle_partition_count
from tests.llm.corpora import documents, prose


def test_heavily_duplicated_rows_do_not_skew_shards(spark):
    rows = (
        [(7, prose(0, 40))] * 2_500
        + [(None, None)] * 2_500
        + [(seed, prose(seed, 40)) for seed in range(200)]
    )
    corpus = ShardedCorpus(documents(spark, rows), shard_bytes=20_000)
    shard_sizes_df = corpus.visit(
        None, lambda shard, _: pa.table({"rows": [len(shard.texts)]}), "rows long"
    )
    assert sum(row.rows for row in shard_sizes_df.collect()) == 2 + 2 + 200


def test_shuffle_partitions_grow_in_count_then_in_size(spark):
    assert [
        get_shuffle_partition_count(spark, num_groups, 6)
        for num_groups in (1, 6_000, 600_000, 25_600_000)
    ] == [1, 1_000, 10_000, 100_000]
