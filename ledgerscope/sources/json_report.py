"""Publishing reports as small JSON text files, one folder per run.

A published report is one text file ``<run folder>/<report>.txt`` holding a
JSON array of ``[label, value]`` pairs.  Reports are bounded (a series per
calendar month, a top-k list), so the finished rows are fetched and written
through the Hadoop file system API, which reaches local disks, HDFS and S3A
alike.  Each file is written under a temporary name and renamed, so a reader
(or a resumed run) never sees half a report.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: strftime pattern of run folder names, e.g. '10-01-2027_04:43:29'.
RUN_FOLDER_FORMAT = "%d-%m-%Y_%H:%M:%S"

#: Empty file that marks a run folder as taken.
CLAIM_FILE = "_STARTED"

#: File that a run renews in its folder while it is going, and seconds between two renewals.
OWNER_FILE, RENEWAL_SECONDS = "_RUNNING", 30


def run_folder_name(start: dt.datetime | None = None) -> str:
    return (start or dt.datetime.now()).strftime(RUN_FOLDER_FORMAT)


def new_run_folder(spark: SparkSession, out_root: str) -> str:
    """Create a run folder below ``out_root`` and return its name.

    Runs started within one second get names of the following seconds.
    """
    start = dt.datetime.now()
    while True:
        name = run_folder_name(start)
        claim = f"{out_root.rstrip('/')}/{name}/{CLAIM_FILE}"
        fs, path = filesystem_of(spark, claim)
        if not fs.exists(path.getParent()):
            try:
                fs.create(path, False).close()
                return name
            except Py4JJavaError:
                # Another run was faster, unless the folder can't be written at all.
                if not fs.exists(path):
                    raise
        start += dt.timedelta(seconds=1)


def filesystem_of(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path.

    The session's own settings apply, such as an object store's endpoint.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), hpath


def is_running(spark: SparkSession, folder: str) -> bool:
    """Whether a run still writes to ``folder``: it renewed its mark within the last ten periods."""
    fs, mark = filesystem_of(spark, f"{folder}/{OWNER_FILE}")
    return fs.exists(mark) and time.time() - fs.getFileStatus(mark).getModificationTime() / 1000 < 10 * RENEWAL_SECONDS


@contextmanager
def running(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark ``folder`` as in use for as long as the block runs."""
    fs, mark = filesystem_of(spark, f"{folder}/{OWNER_FILE}")
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(RENEWAL_SECONDS):
            fs.create(mark, True).close()

    fs.create(mark, True).close()
    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        ended.set()
        renewal.join()
        fs.delete(mark, False)


def _plain(value):
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def report_text(pairs: list) -> str:
    """JSON array text of pairs; integers in full, means as JSON numbers."""
    return json.dumps([_plain(list(p)) for p in pairs])


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem_of(spark, path)
    return bool(fs.exists(hpath))


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically (temporary name, then rename)."""
    fs, final = filesystem_of(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def publish_report(spark: SparkSession, folder: str, report: str, pairs: list) -> int:
    """Write one report file into ``folder``; returns the number of pairs written."""
    write_text_file(spark, f"{folder.rstrip('/')}/{report}.txt", report_text(pairs))
    return len(pairs)
