"""CSV alert folders: listing, reading by header name, and backfilling the alert table.

Input is a file listing with ``path``, ``modification_time``, ``length`` and the
whole ``content`` of each file, as ``spark.read.format("binaryFile")`` returns
for a folder (see :func:`list_folder`).  Files in one folder may order their
columns differently, so every row is matched to its own file's header by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import ALERT_COLUMNS, ALERT_DOUBLE_COLUMNS, ALERT_INT_COLUMNS
from riskloom.operators.ordering import number_rows


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under ``folder`` with its text content, in the listing layout."""
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.select("path", F.col("modificationTime").alias("modification_time"), "length",
                      F.col("content").cast("string").alias("content"))


def _base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_data_file(path: Column) -> Column:
    """Not hidden: the base name starts with neither '.' nor '_', and no folder starts with '_'."""
    parts = F.split(path, "/")
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1)))
    hidden_folder = F.exists(F.when(F.size(parts) > 1, folders).otherwise(F.array()), lambda s: s.startswith("_"))
    name = _base_name(path)
    return ~(name.startswith(".") | name.startswith("_") | hidden_folder)


def file_inventory(listing: DataFrame) -> DataFrame:
    """Data files with folder, base name, size and modification time."""
    files = listing.filter(is_data_file(F.col("path")))
    return files.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        _base_name(F.col("path")).alias("file_name"),
        F.col("length").alias("bytes"),
        F.col("modification_time").alias("modified"),
    )


def csv_files(listing: DataFrame, min_bytes: int = 10) -> DataFrame:
    """Data files named '*.csv' of at least ``min_bytes`` bytes."""
    return listing.filter(is_data_file(F.col("path")) & F.col("path").endswith(".csv")
                          & (F.col("length") >= min_bytes))


def parse_alert_csv(files: DataFrame) -> DataFrame:
    """One typed alert row per non-empty data line, matched to its file's header by name.

    ``line_no`` counts from 1 for the header.  Empty cells, cells that do not
    convert and columns a file lacks are NULL; unknown columns are ignored.  A
    cell holding just two quotes is the empty text.
    """
    lines = files.select("path", F.split(F.col("content"), "\r?\n").alias("_lines"))
    header = F.transform(F.split(F.col("_lines")[0], ","), lambda h: F.substring_index(F.trim(h), "/", -1))
    # The header is computed before the explode, so exploded lines do not each
    # carry the file's whole line array.
    with_header = lines.select("path", header.alias("_header"), "_lines")
    rows = with_header.select("path", "_header", F.posexplode("_lines").alias("_pos", "_line"))
    rows = rows.filter((F.col("_pos") >= 1) & (F.length("_line") > 0))
    rows = rows.withColumn("_cells", F.split(F.col("_line"), ",", -1))
    values = {}
    for name in ALERT_COLUMNS:
        idx = F.array_position(F.col("_header"), name).cast("int")
        text = F.get(F.col("_cells"), idx - 1)
        # An empty cell is NULL; a cell of two quotes is the empty text, as a CSV writer emits it.
        cell = F.when(idx > 0, F.when(text == F.lit('""'), F.lit("")).otherwise(F.nullif(text, F.lit(""))))
        if name in ALERT_INT_COLUMNS:
            cell = cell.try_cast("int")
        elif name in ALERT_DOUBLE_COLUMNS:
            cell = cell.try_cast("double")
        values[name] = cell
    return rows.select("path", (F.col("_pos") + 1).cast("int").alias("line_no"),
                       *[v.alias(k) for k, v in values.items()])


def read_alert_files(listing: DataFrame) -> DataFrame:
    """All alert rows of the CSV data files in ``listing``."""
    return parse_alert_csv(csv_files(listing))


def read_last_files(listing: DataFrame, folder: str, n: int = 80, by: str = "name") -> DataFrame:
    """Alert rows of the last ``n`` '.csv' data files directly in ``folder``.

    ``by="name"`` takes the greatest paths; ``by="modified"`` the newest files
    (ties by path), since part numbers do not follow time.  Only the chosen
    paths (at most ``n``) are shared with the reading tasks.
    """
    folder = folder.rstrip("/")
    direct = (is_data_file(F.col("path")) & F.col("path").endswith(".csv")
              & (F.regexp_extract("path", r"^(.*)/[^/]*$", 1) == folder))
    order = ([F.col("path").desc()] if by == "name"
             else [F.col("modification_time").desc(), F.col("path").desc()])
    chosen = listing.filter(direct).select("path", "modification_time").orderBy(*order).limit(n).select("path")
    picked = csv_files(listing).join(F.broadcast(chosen), "path", "left_semi")
    return parse_alert_csv(picked)


def backfill_rows(file_rows: DataFrame, store: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Alerts from files that the store lacks, one per (transaction_id, timestamp).

    The first copy by (path, line_no) wins.  ``id`` continues after the store's
    largest id and ``created_at`` is the run time.  ``earlier`` holds the rows of
    earlier backfills.  With them, running again yields nothing, also for alerts
    without a time, which match no other alert of the store.
    """
    typed = file_rows.withColumn("timestamp", F.col("timestamp").try_cast("double"))
    rest = [c for c in ALERT_COLUMNS if c not in ("transaction_id", "timestamp")]
    first = typed.groupBy("transaction_id", "timestamp").agg(
        F.min(F.struct("path", "line_no", *rest)).alias("_f"))
    first = first.select("transaction_id", "timestamp", *[F.col(f"_f.{c}").alias(c) for c in rest])
    known = store.select("transaction_id", "timestamp").filter(F.col("timestamp").isNotNull())
    new = first.join(known, ["transaction_id", "timestamp"], "left_anti")
    ids = store.select("id")
    if earlier is not None:
        same = [new[c].eqNullSafe(earlier[c]) for c in ("transaction_id", "timestamp")]
        new = new.join(earlier, same[0] & same[1], "left_anti")
        ids = ids.unionAll(earlier.select("id"))
    top = ids.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = number_rows(new, [F.col("transaction_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first()],
                           "id", start=int(top) + 1)
    return numbered.select("id", F.current_timestamp().alias("created_at"), *ALERT_COLUMNS)


def append_alerts(rows: DataFrame, table_path: str) -> int:
    """Append alert rows to the Parquet alert table; returns the number appended."""
    rows = rows.persist()
    try:
        count = rows.count()
        if count:
            rows.write.mode("append").parquet(table_path)
        return count
    finally:
        rows.unpersist()
