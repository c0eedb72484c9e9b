"""Results must not depend on how tables are split into files, nor stop at odd times."""

import pytest
from pyspark.sql import functions as F

from riskloom import session
from riskloom.functions.times import iso_text_to_ts, parse_event_time
from riskloom.plans import model_jobs


@pytest.fixture(scope="module")
def split_tables(spark, sf_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("txn_history", "txn_stream"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_samples_do_not_depend_on_files(spark, sf_dir, split_tables):
    for job in (model_jobs.sample_exact, model_jobs.random_split):
        one, other = (job(spark, folder) for folder in (sf_dir, split_tables))
        assert one.count() == other.count()
        assert one.exceptAll(other.select(*one.columns)).count() == 0


def test_times_out_of_range_are_null(spark):
    texts = ["1772382284350866", "9" * 37, "1772382284.5", "12:30:00", "2026-03-01T12:30:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(*(c.alias(n) for c, n in zip(parse_event_time(F.col("t")), ("ts", "form"))),
                        iso_text_to_ts(F.col("t")).isNotNull().alias("iso")).collect()
    assert [r["form"] for r in found] == [None, None, "epoch", None, "iso"]
    assert [r["ts"] is None for r in found] == [True, True, False, True, False]
    assert [r["iso"] for r in found] == [False, False, False, False, True]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
