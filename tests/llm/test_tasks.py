"""Test Arrow batch sizes for Python workers and bounded sample collection."""

import pyarrow as pa

from waitline.llm.tasks import collect_bounded_sample, prepare_workers


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000 + id) AS text"
    )
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 3_000_000
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_bounded_sample(
            spark.range(0, 5000, 1, n_partitions).toDF("doc_id"), 100
        )
        for n_partitions in (1, 7)
    )
    assert (
        len(single_partition_sample) == 100
        and single_partition_sample == multi_partition_sample
    )
