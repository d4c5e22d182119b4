"""Report sink: a folder of UTF-8 CSV text with one header line.

Money is printed with its two decimals (decimal columns are written as their
exact text), text is quoted whenever it holds a comma, quote, line break or
outer space, and an empty report still gets its header.

Each write goes to a new folder ``<reports>/<name>/written=<stamp>``; the newest
folder is the report and replaces the earlier ones for readers, while nothing
already written is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def new_report_path(reports_dir: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{reports_dir.rstrip('/')}/{name}/written={stamp}-{uuid.uuid4().hex[:8]}"


def write_report(df: DataFrame, reports_dir: str, name: str, single_file: bool = True) -> str:
    """Writes ``df`` as the newest version of report ``name``; returns its folder.

    Rows keep the report's order: a sorted report is written by one task when
    ``single_file`` is set (reports are small or bounded by the calendar);
    otherwise each range partition of the sort becomes one file, in order.
    """
    path = new_report_path(reports_dir, name)
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def latest_report_path(spark: SparkSession, reports_dir: str, name: str) -> str:
    """The newest complete version of report ``name``; raises if none was written."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{reports_dir.rstrip('/')}/{name}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "written=*/_SUCCESS"))
    if not done:
        raise FileNotFoundError(f"no report {name} in {reports_dir}")
    return max(str(f.getPath().getParent()) for f in done)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a report folder back with its declared schema."""
    return (
        spark.read.schema(schema)
        .options(**{**CSV_OPTIONS, "emptyValue": ""})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
