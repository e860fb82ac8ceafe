"""Python run on executors works where the package is not installed."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})  # the driver alone can import the package
    from pyspark.sql import SparkSession
    from tillroll.sources.landing import csv_records
    from tillroll.sources.workbooks import scan_workbooks
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .getOrCreate())
    files = spark.createDataFrame([("f.csv", "h\\na,b\\n")], "file_name string, body string")
    assert [r.line_no for r in csv_records(files).collect()] == [1, 2]
    books = spark.createDataFrame([("x.xlsx", bytearray(b"not a zip"))], "path string, content binary")
    try:
        scan_workbooks(books).collect()
    except Exception as exc:
        assert "BadZipFile" in str(exc), exc
    print("ok")
    """
)


def test_decoders_run_on_workers_without_the_package():
    workdir = tempfile.mkdtemp(prefix="deploy-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=workdir, env=env,
        capture_output=True, text=True, timeout=300,
    )
    assert result.stdout.strip().endswith("ok"), result.stderr[-2000:]


UNSET_SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    from tillroll.plans import publish, reports
    # A session without a checkpoint setting: the jobs must pick their own folder.
    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert not spark.conf.get("spark.checkpoint.dir", None)
    assert not spark.sparkContext.getCheckpointDir()
    assert reports.star_join(spark, {source!r}).count() > 0
    assert publish.snapshot_refresh(spark, {source!r}).count() == 7
    print("ok")
    """
)
