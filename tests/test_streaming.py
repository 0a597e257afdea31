"""Tests for streaming jobs that receive out-of-order data in several batches and restart after each one."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from panelspark.sources.keyed_table import ParquetTable
from panelspark.streaming import monitoring

NUM_BATCHES = 3


class IncrementalFeed:
    """Data directory whose streaming source tables receive rows in randomly ordered batches."""

    def __init__(self, source: str, base_dir: Path):
        self.source = source
        self.data = str(base_dir / "data")
        self.output = str(base_dir / "output")
        for name in ("served_trees", "feature_rows", "predicted_data"):
            shutil.copytree(f"{source}/{name}.parquet", f"{self.data}/{name}.parquet")

    def deliver(self, batch_id: int) -> None:
        for name in ("feature_messages", "country_years"):
            table = pq.read_table(f"{self.source}/{name}.parquet")
            shuffled = np.random.default_rng(6).permutation(table.num_rows)
            Path(f"{self.data}/{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table.take(shuffled[batch_id::NUM_BATCHES]),
                f"{self.data}/{name}.parquet/{batch_id}.parquet",
            )

    def run_after_each_delivery(self, spark, job):
        for batch_id in range(NUM_BATCHES):
            self.deliver(batch_id)
            result = job(spark, self.data, self.output)
        return result


@pytest.fixture
def feed(awkward_dir, tmp_path) -> IncrementalFeed:
    return IncrementalFeed(awkward_dir, tmp_path)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@pytest.mark.parametrize("job", [monitoring.stream_hourly_message_counts])
def test_empty_topic_produces_empty_table(spark, feed, job):
    Path(f"{feed.data}/feature_messages.parquet").mkdir()

    assert job(spark, feed.data, feed.output).isEmpty()


class FailsAfterWrite(ParquetTable):
    """Table that raises after an upsert, before the stream can commit its checkpoint."""

    def upsert(self, changes):
        super().upsert(changes)
        raise ConnectionError("lost the cluster")
