"""Settings that the entry points give a session."""

from linkgraph.session import use_utc

ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SKEWED = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_tasks_read_little_enough_to_sort_in_memory(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY, "64MB")
    session.conf.set(SKEWED, "256m")
    use_utc(session)
    assert (session.conf.get(ADVISORY), session.conf.get(SKEWED)) == (f"{12 * 2**20}b", f"{24 * 2**20}b")


def test_smaller_shuffle_sizes_are_kept(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY, "2k")
    session.conf.set(SKEWED, "16mb")
    use_utc(session)
    assert (session.conf.get(ADVISORY), session.conf.get(SKEWED)) == ("2k", "16mb")


def test_shuffles_have_pieces_enough_for_large_tables(spark):
    session = spark.newSession()
    use_utc(session)
    assert int(session.conf.get(PIECES)) == 1000
    session.conf.set(PIECES, "3000")
    use_utc(session)
    assert int(session.conf.get(PIECES)) == 3000
