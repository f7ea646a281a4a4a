"""Readers that turn files on disk into line tables.

``read_tar_members`` unpacks ``.tar.gz`` archives into ``(archive, member,
line_no, line)`` rows, the layout the grid and station jobs consume.
``read_text_lines`` does the same for plain text files such as the annual
climate CSVs, giving ``(file_name, line_no, line)``.

A gzip stream cannot be split, so one task reads one archive: parallelism
comes from having several archives, and the rows are repartitioned right after
so that parsing runs wide. Unpacking is the one step that needs Python
(``tarfile``); it runs inside ``mapInPandas`` on the executors, streams each
archive from the filesystem and yields bounded Arrow batches, so no archive
content passes through the driver or sits whole in memory.
"""

from __future__ import annotations

import re
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MEMBER_LINES_SCHEMA = StructType([
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

_BATCH_ROWS = 50_000


def _archive_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _open_stream(path: str):
    """Open ``path`` (a local path or any URI pyarrow's filesystems understand) for streaming."""
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def _unpack(member_pattern: str | None):
    pattern = re.compile(member_pattern) if member_pattern else None
    columns = MEMBER_LINES_SCHEMA.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for path in batch["path"]:
                archive = _archive_name(path)
                with _open_stream(path) as raw, tarfile.open(fileobj=raw, mode="r|*") as tar:
                    for info in tar:
                        base = info.name.rstrip("/").rsplit("/", 1)[-1]
                        if pattern is not None and not pattern.search(base):
                            continue
                        if info.isdir():
                            name = info.name if info.name.endswith("/") else info.name + "/"
                            rows.append((archive, name, 0, None))
                        elif info.isfile():
                            fh = tar.extractfile(info)
                            if fh is None:
                                continue
                            for i, line in enumerate(fh, start=1):
                                text = line.decode("utf-8", errors="replace").rstrip("\r\n")
                                rows.append((archive, info.name, i, text))
                                if len(rows) >= _BATCH_ROWS:
                                    yield pd.DataFrame(rows, columns=columns)
                                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return run


def read_tar_members(spark: SparkSession, path: str, member_pattern: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Read the members of one or more ``.tar.gz`` archives as lines.

    ``path`` may be a file, a folder or a glob. Only the archive paths are
    listed by Spark; each task streams its archives from the filesystem, so
    memory stays bounded by one batch of lines whatever the archive size.
    ``member_pattern`` is a regular expression searched in each member's base
    name (not its full path or any object representation); non-matching
    members are skipped. Directory entries give one row with ``line_no`` 0 and
    a NULL line. ``partitions`` (default: the session's shuffle partitions)
    spreads the lines for parsing.
    """
    paths = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tar.gz")
             .load(path).select("path"))
    n_archives = paths.count()
    # One archive per task (round-robin, so no two archives share a task
    # while another task idles): a gzip stream is read sequentially anyway.
    paths = paths.repartition(max(1, n_archives))
    lines = paths.mapInPandas(_unpack(member_pattern), MEMBER_LINES_SCHEMA)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers.

    Each file is read whole (``wholetext``) so line numbers are exact; meant
    for many small files such as per-country annual series. A trailing line
    break does not produce an extra empty line.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("path"), F.col("value")))
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return raw.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.posexplode(F.split(body, r"\r?\n", -1)).alias("__pos", "line"),
    ).select("file_name", (F.col("__pos") + 1).cast("bigint").alias("line_no"), "line")
