import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose, assert_array_equal

from cohortwise.operators.passes import Blocks
from cohortwise.operators.projection import Projection
from tests.tables import customers, make_identity_scaler


def test_cache_is_materialized_eagerly_and_only_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    with Blocks.pack(
        spark.range(100).mapInArrow(count_rows, "id BIGINT"), "array(double(id))"
    ).cached() as blocks:
        assert n_read.value == 100
        assert_array_equal(
            blocks.add_up([(0, lambda block: block.sum(axis=1))]), [[4_950]]
        )
    assert n_read.value == 100


def test_large_partition_is_read_in_bounded_batches(spark):
    n_rows, n_features = 150_001, 23
    uncached_blocks = Blocks.pack(
        spark.range(n_rows, numPartitions=1),
        f"array_repeat(double(id), {n_features})",
        "id % 2",
    )
    with uncached_blocks.cached() as blocks:
        batch_sizes_df = blocks.table.mapInArrow(
            lambda batches: (
                pa.record_batch({"size": [batch.nbytes]}) for batch in batches
            ),
            "size BIGINT",
        )
        assert max(row.size for row in batch_sizes_df.collect()) < 6 << 20
        sums = blocks.add_up(
            [(group, lambda block: block.sum(axis=1)) for group in range(2)]
        )
    assert_array_equal(
        sums, [[sum(range(group, n_rows, 2))] * n_features for group in range(2)]
    )


def test_projection_fit_calls_map_in_arrow_once(spark, monkeypatch):
    points = np.array([[3.0, 0], [-3, 0], [0, 1], [0, -1]])
    df = customers(spark, points)
    calls, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *args: calls.append(args) or map_in_arrow(*args)
    )
    assert_allclose(
        Projection.fit(df, make_identity_scaler(points)).variance_shares, [0.9, 0.1]
    )
    assert len(calls) == 1
