"""Check that hot keys are spread across tasks, even with adaptive query execution disabled."""

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import assert_same_rows, rows_of
from threadmood.operators.deliveries import deduplicate_stream
from threadmood.operators.skew import salted_join
from threadmood.operators.trends import video_scores

N_ROWS = 24_000


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    return new_session


def max_rows_per_task(df, partition_id):
    return max((n for _, n in rows_of(df.groupBy(partition_id).count())), default=0)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_regular_join(session, how):
    join_key = expr("CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 0 END")
    skewed_df = session.range(N_ROWS).withColumn("key", join_key)
    lookup_df = session.range(0, N_ROWS, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(rows_of(joined_df), rows_of(skewed_df.join(lookup_df, "key", how)))
    assert max_rows_per_task(joined_df, spark_partition_id()) < N_ROWS / 2


def test_ranking_spreads_tied_videos_across_partitions(session):
    sentiments_df = session.range(N_ROWS + 3).selectExpr(
        f"least(id, {N_ROWS}) AS video_id", "if(id = 0, -1, 1) AS sentiment"
    )
    scores_df = video_scores(sentiments_df)
    counts_by_rank = dict(rows_of(scores_df.groupBy("score_rank").count()))
    assert counts_by_rank == {1: 1, 2: N_ROWS - 1, N_ROWS + 1: 1}
    assert max_rows_per_task(scores_df, spark_partition_id()) < N_ROWS / 2


def test_few_hot_key_duplicates_reach_state_store(session, tmp_path):
    df = session.range(N_ROWS, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id) AS id"
    )
    df.write.parquet(f"{tmp_path}/inbox")
    stream = session.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
    writer = (
        deduplicate_stream(stream, ["id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == N_ROWS * 2 // 3 + 1
    assert state.customMetrics["numDroppedDuplicateRows"] < 4
