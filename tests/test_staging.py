"""Intermediate tables are removed once the job that wrote them has published its results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.test_lifecycle import scenario
from vulnscope.sources.staging import checkpoint_root, materialize, passing_stages
from vulnscope.sources.store import HistoryStore


def stages(spark):
    return set(Path(urlparse(checkpoint_root(spark)).path).glob("stage-*"))


def test_only_tables_of_the_block_are_removed(spark):
    kept = materialize(spark.range(3))
    before = stages(spark)
    with pytest.raises(ZeroDivisionError), passing_stages(spark):
        outer = materialize(spark.range(4))
        with passing_stages(spark):
            materialize(spark.range(5))
            assert len(stages(spark) - before) == 2
        assert len(stages(spark) - before) == 1 and outer.count() == 4
        1 / 0
    assert before and stages(spark) == before and kept.count() == 3


def test_a_load_leaves_only_its_store(spark, scratch):
    landed, store = scenario(spark), HistoryStore(spark, f"{scratch}/store")
    before = stages(spark)
    store.load(landed)
    assert stages(spark) == before
    assert store.history(landed).issues_snapshot.count() == store.run_log().agg({"issues": "sum"}).first()[0] > 0
