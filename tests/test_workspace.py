from concurrent.futures import ThreadPoolExecutor

from tributary.workspace import SHUFFLE_CLEANUP, checkpointed, stored


def test_threads_leave_the_sessions_cleanup_setting_as_it_was(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, None)

    def both(i):
        df = spark.range(100).repartition(2)
        return checkpointed(df).count() + stored(df, f"part{i}").count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(both, range(8))) == [200] * 8
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == before
