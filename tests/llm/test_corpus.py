from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from forecourt.llm.corpus import sample_per_label, with_shard
from tests.support import to_multiset


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 5, "rare").otherwise("common").alias("label")
    df = spark.range(6000).select(label, F.least("id", F.lit(4000)).alias("value"))
    sample_df = sample_per_label(df, "label", 50)
    assert to_multiset(sample_df, "label") == {"rare": 5, "common": 50}
    assert to_multiset(sample_df) == to_multiset(
        sample_per_label(df.repartition(5), "label", 50)
    )


def test_skewed_group_is_split_into_balanced_shards(spark):
    df = spark.range(9000).withColumn(
        "group", F.greatest(F.expr("id div 30 - 99"), F.lit(0))
    )
    group_sizes = np.array([3000, *[30] * 200, 0])
    shard_sizes = to_multiset(
        with_shard(df, "group", group_sizes, F.xxhash64("id"), 500), "shard"
    )
    assert len(shard_sizes) == 18 and shard_sizes.total() == 9000
    assert max(shard_sizes.values()) < 600
