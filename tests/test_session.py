"""Size-checked broadcasts: hinted only within both the row and the byte bound."""

from routeflow.session import checked_broadcast


def test_broadcast_only_within_row_and_byte_bounds(spark):
    small = spark.createDataFrame([("runs/a.csv", 1), ("runs/b.csv", 2), (None, 3)], "file string, n int")
    # 10 + 10 + 0 string bytes and three 4-byte ints.
    _, hinted = checked_broadcast(small, max_rows=3, max_bytes=32)
    assert hinted
    _, hinted = checked_broadcast(small, max_rows=3, max_bytes=31)
    assert not hinted
    _, hinted = checked_broadcast(small, max_rows=2)
    assert not hinted
    stored, hinted = checked_broadcast(small.where("n > 5"))
    assert hinted and stored.count() == 0


def test_initial_shuffle_width_is_set_only_where_the_session_names_none(spark):
    from routeflow.session import INITIAL_PARTITIONS_KEY, apply_recommended_conf

    previous = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    try:
        spark.conf.unset(INITIAL_PARTITIONS_KEY)
        apply_recommended_conf(spark)
        cores = spark.sparkContext.defaultParallelism
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert int(spark.conf.get(INITIAL_PARTITIONS_KEY)) == max(4 * cores, shuffle)
        spark.conf.set(INITIAL_PARTITIONS_KEY, "7")
        apply_recommended_conf(spark)
        assert spark.conf.get(INITIAL_PARTITIONS_KEY) == "7"
    finally:
        if previous is None:
            spark.conf.unset(INITIAL_PARTITIONS_KEY)
        else:
            spark.conf.set(INITIAL_PARTITIONS_KEY, previous)
