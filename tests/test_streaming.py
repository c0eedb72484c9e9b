"""Streaming jobs equal their batch versions, and a restart stores nothing twice."""

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from riskloom.sources.tables import read_table
from riskloom.sources.topic import TOPIC_SCHEMA
from tests.compare import diff


@pytest.fixture(scope="module")
def topic_parts(spark, sf_dir):
    """The captured topic split into three files in a fresh folder, to stream in several batches."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = read_table(spark, sf_dir, "txn_stream")
    top = msgs.agg(F.max("kafka_offset")).first()[0] + 1
    for i in range(3):
        part = msgs.filter((F.col("kafka_offset") >= i * top // 3) & (F.col("kafka_offset") < (i + 1) * top // 3))
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    flat = tempfile.mkdtemp(prefix="topic-flat-")
    for i in range(3):
        src = os.path.join(folder, f"batch{i}")
        name = [n for n in os.listdir(src) if n.endswith(".parquet")][0]
        target = os.path.join(flat, f"part{i}.parquet")
        shutil.copy(os.path.join(src, name), target)
        # The file source reads files oldest first: make the order explicit.
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return flat


def test_stream_source_schema():
    assert [f.name for f in TOPIC_SCHEMA.fields] == ["kafka_offset", "kafka_partition", "kafka_timestamp", "value"]
