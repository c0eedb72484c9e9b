"""CSV alert folders: hidden files, header alignment, and an idempotent backfill."""

import datetime as dt

from pyspark.sql import functions as F

from riskloom.plans import file_jobs
from riskloom.session import run_folder
from riskloom.sources import alert_files

HEADER = "transaction_id,timestamp,type,amount,ml_score,severity,is_fraud_final"


def listing(spark):
    now = dt.datetime(2026, 3, 1)
    # Made-up folder listing: data files, a hidden checksum, a log file, odd headers and line ends.
    files = [
        ("/a/part-1.csv", f"{HEADER}\ntxn_1,1772382284.1,TRANSFER,10.5,0.9,high,1\n\ntxn_2,,DEBIT,,x,low,1\n"),
        ("/a/part-2.csv", " data/severity ,timestamp,transaction_id\r\ncritical,1772382285,txn_3\r\nlow,\"\",txn_4\r\n"),
        ("/a/part-3.csv", HEADER + "\n"),
        ("/a/part-4.csv", ""),
        ("/a/.part-1.csv.crc", "crc"),
        ("/a/_spark_metadata/0", "v1"),
        ("/b/_tmp/part-9.csv", f"{HEADER}\ntxn_9,1,PAYMENT,1,0.1,low,1\n"),
        ("/b/notes.txt", "hello world"),
    ]
    rows = [(p, now, len(c.encode()), c) for p, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content string")


def test_inventory_skips_hidden(spark):
    paths = sorted(r["path"] for r in alert_files.file_inventory(listing(spark)).collect())
    assert paths == ["/a/part-1.csv", "/a/part-2.csv", "/a/part-3.csv", "/a/part-4.csv", "/b/notes.txt"]


def test_read_aligns_by_header(spark):
    rows = {(r["path"], r["line_no"]): r for r in alert_files.read_alert_files(listing(spark)).collect()}
    assert set(rows) == {("/a/part-1.csv", 2), ("/a/part-1.csv", 4), ("/a/part-2.csv", 2), ("/a/part-2.csv", 3)}
    assert rows[("/a/part-2.csv", 3)]["timestamp"] == ""
    assert rows[("/a/part-1.csv", 2)]["amount"] == 10.5
    assert rows[("/a/part-1.csv", 4)]["amount"] is None and rows[("/a/part-1.csv", 4)]["ml_score"] is None
    third = rows[("/a/part-2.csv", 2)]
    assert (third["transaction_id"], third["severity"], third["timestamp"]) == ("txn_3", "critical", "1772382285")
    assert third["type"] is None


def test_backfill_rerun_appends_nothing(spark, sf_dir):
    from riskloom.sources.tables import read_table

    store = read_table(spark, sf_dir, "alert_store")
    files = alert_files.read_alert_files(read_table(spark, sf_dir, "alert_csv_files"))
    table = run_folder(spark, "test-backfill") + "/alerts"
    store.write.parquet(table)
    first = alert_files.backfill_rows(files, spark.read.parquet(table))
    added = alert_files.append_alerts(first, table)
    assert added > 0
    after = spark.read.parquet(table)
    assert after.select("id").distinct().count() == after.count()
    assert after.filter(F.col("id") > store.agg(F.max("id")).first()[0]).count() == added
    assert alert_files.backfill_rows(files, after).count() == 0


def test_last_files_by_name_or_time(spark):
    # Made-up listing where name order and time order disagree.
    header = "transaction_id,timestamp\n"
    rows = [("/f/part-1.csv", dt.datetime(2026, 3, 3), header + "a,1\n"),
            ("/f/part-2.csv", dt.datetime(2026, 3, 1), header + "b,2\n"),
            ("/f/part-3.csv", dt.datetime(2026, 3, 2), header + "c,3\n"),
            ("/f/sub/part-9.csv", dt.datetime(2026, 3, 9), header + "z,9\n")]
    listing = spark.createDataFrame([(p, t, len(c), c) for p, t, c in rows],
                                    "path string, modification_time timestamp, length long, content string")
    by_name = {r["transaction_id"] for r in alert_files.read_last_files(listing, "/f", 2).collect()}
    by_time = {r["transaction_id"] for r in alert_files.read_last_files(listing, "/f", 2, by="modified").collect()}
    assert by_name == {"b", "c"} and by_time == {"a", "c"}


def test_backfill_job_keeps_each_alert_once(spark, sf_dir):
    first = sorted(r["id"] for r in file_jobs.backfill_alerts_from_files(spark, sf_dir).collect())
    again = sorted(r["id"] for r in file_jobs.backfill_alerts_from_files(spark, sf_dir).collect())
    assert first and first == again


def test_alert_without_time_is_backfilled_once(spark):
    files = alert_files.read_alert_files(listing(spark))
    store = spark.createDataFrame([], "id long, transaction_id string, timestamp double")
    first = alert_files.backfill_rows(files, store)
    assert first.count() == 4
    assert alert_files.backfill_rows(files, store, first).count() == 0
