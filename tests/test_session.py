"""Tests for temporary session config overrides, including use from multiple threads."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from webindex.session import session_settings

CONFIG_KEY = "spark.webindex.test.setting"


def seen_inside(spark, value: str) -> str:
    with session_settings(spark, {CONFIG_KEY: value}):
        return spark.conf.get(CONFIG_KEY)


def test_overrides_nest_and_restore_conf_on_error(spark):
    with pytest.raises(KeyError), session_settings(spark, {CONFIG_KEY: "outer"}):
        assert (seen_inside(spark, "inner"), spark.conf.get(CONFIG_KEY)) == (
            "inner",
            "outer",
        )
        raise KeyError
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_overrides_block_only_threads_sharing_a_session(spark):
    with ThreadPoolExecutor(2) as pool:
        with session_settings(spark, {CONFIG_KEY: "first"}):
            same_session_future = pool.submit(seen_inside, spark, "second")
            new_session_future = pool.submit(seen_inside, spark.newSession(), "third")
            assert new_session_future.result(timeout=30) == "third"
            assert not wait([same_session_future], timeout=0.2).done
        assert same_session_future.result(timeout=30) == "second"
