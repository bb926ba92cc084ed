"""Results kept in the shared folder, where later applications find them.

A result belongs to the version of the data it was made from and to the settings it was made with.
It is written to a folder of its own and noted once it is complete.  A job that is stopped thus
leaves the last complete result in place, and what was made once is not made again until the data
or the settings change.  Earlier results stay until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import threading
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import shared_root

NOTES = "made_from string, folder string, finished_at timestamp"

_LOCK = threading.RLock()
_KNOWN: dict[tuple[str, str], str] = {}


def source_version(spark: SparkSession, path: str) -> str:
    """A value that changes with any file of a table, whatever file system it is on.

    A single local file is looked at directly; everything else is listed by Spark, which reads no content.
    """
    if os.path.isfile(path):
        stat = os.stat(path)
        return f"{stat.st_size}-{stat.st_mtime_ns}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    seen = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{seen[0]}-{seen[1]}"


def short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def results_dir(spark: SparkSession, name: str, source: str) -> str:
    """Where the results called ``name`` that are made from one table are kept."""
    return os.path.join(shared_root(spark), "tarmac", name, short_hash(source))


def made_from(spark: SparkSession, source: str, settings: dict) -> str:
    return json.dumps({"source": source, "version": source_version(spark, source), **settings}, sort_keys=True)


def notes(spark: SparkSession, kept_in: str) -> DataFrame:
    """What is noted about complete results, empty before the first one."""
    try:
        return spark.read.schema(NOTES).json(os.path.join(kept_in, "notes"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], NOTES)


def newest(spark: SparkSession, name: str, source: str) -> str | None:
    """Folder of the last complete result made from any version of a table."""
    last = notes(spark, results_dir(spark, name, source)).orderBy(F.desc("finished_at")).first()
    return last and last.folder


def kept(spark: SparkSession, name: str, source: str, make: Callable[[str], object], **settings) -> str:
    """Folder of the result for the present data and settings; ``make`` writes it if there is none."""
    kept_in = results_dir(spark, name, source)
    wanted = made_from(spark, source, settings)
    with _LOCK:
        folder = _KNOWN.get((kept_in, wanted))
        if folder is None:
            found = notes(spark, kept_in).where(F.col("made_from") == wanted).orderBy(F.desc("finished_at")).first()
            folder = found and found.folder
        if folder is None:
            folder = os.path.join(kept_in, uuid.uuid4().hex[:12])
            make(folder)
            note = spark.createDataFrame([(wanted, folder, dt.datetime.now(dt.timezone.utc))], NOTES)
            note.coalesce(1).write.mode("append").json(os.path.join(kept_in, "notes"))
        _KNOWN[kept_in, wanted] = folder
        return folder


def resumed_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job on the present data goes on after a stop."""
    return os.path.join(results_dir(spark, name, source), short_hash(made_from(spark, source, {})))
