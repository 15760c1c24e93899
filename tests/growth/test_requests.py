"""Test that serving shuffles each user list at most once, and only matches for a small batch."""

import pytest

from nearshelf.streaming.serving import RequestServingStream
from tests.support.frames import assert_same_rows
from tests.support.shuffles import measuring_shuffles


@pytest.mark.parametrize(("count", "most_rows"), [(100, 2_000), (20_000, 50_000)])
def test_prefiltering_does_not_shuffle_user_lists(spark, tmp_path, count, most_rows):
    entries = "transform(array(id, id + 1), item -> named_struct('item_id', item, 'weight', 1d))"
    user_lists = spark.range(20_000).selectExpr(
        "id AS user_id", f"{entries} AS entries"
    )
    batch_df = spark.range(count).selectExpr(
        "id request_id", "id user_id", "array(id) basket"
    )
    job = RequestServingStream(spark, str(tmp_path), user_lists)
    with measuring_shuffles(spark) as shuffle_metrics:
        job.store(batch_df)
    assert_same_rows(job.read(), [(user, user, [user + 1]) for user in range(count)])
    assert shuffle_metrics.rows < most_rows
