"""A table is broadcastable only if its input files are known to fit within the threshold."""

import pytest

from ratecraft.sources.sizes import get_broadcast_threshold, is_broadcastable

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("77", 77), ("77b", 77), ("2k", 2048), ("10MB", 10 << 20)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_KEY, setting)
    assert get_broadcast_threshold(session) == limit


def test_size_estimate_includes_all_input_files(spark, tmp_path):
    session = spark.newSession()
    paths = [str(tmp_path / name) for name in ("plain", "50% of a+b")]
    for path in paths:
        session.range(0, 1000, numPartitions=2).write.parquet(path)
    left, right = (session.read.parquet(path) for path in paths)
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    session.conf.set(BROADCAST_THRESHOLD_KEY, n_bytes)
    assert is_broadcastable(left.join(right, "id"))
    session.conf.set(BROADCAST_THRESHOLD_KEY, n_bytes - 1)
    assert is_broadcastable(left) and not is_broadcastable(left.join(right, "id"))


def test_table_without_input_files_is_not_broadcastable(spark):
    assert not is_broadcastable(spark.range(10**12))
