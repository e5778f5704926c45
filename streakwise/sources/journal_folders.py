"""Folders of text journals, one file per user or as the library writes them.

Spark's own readers skip files whose names start with ``_`` or ``.``, and a
username may.  So flat folders are listed and read with Arrow's file systems
inside tasks, which also keeps every other character of a name.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from streakwise.sources.journal_text import RECORD_COLUMNS, parse_records, read_journal_folder

JOURNALS = "data"  # the subfolder of a flat folder that holds the files
NAMES_AT_ONCE = 10_000
BYTES_AT_ONCE = 16 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.rstrip("/"))


def _list(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            if len(batch):
                found = files.get_file_info(fs.FileSelector(f"{root}/{JOURNALS}", recursive=True))
                paths = [f.path[len(root) + 1 :] for f in found if f.is_file and f.path.endswith(".txt")]
                for at in range(0, len(paths), NAMES_AT_ONCE):
                    yield pd.DataFrame({"path": paths[at : at + NAMES_AT_ONCE]})

    return run


def _read(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        rows, size = [], 0
        for batch in batches:
            for path in batch["path"]:
                with files.open_input_stream(f"{root}/{path}") as file:
                    raw = file.read()
                rows.append((path, raw.decode(errors="replace")))
                size += len(raw)
                if size >= BYTES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=["path", "content"])
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=["path", "content"])

    return run


def read_flat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of every ``data/<username>.txt`` under ``folder``.

    One task lists the names and all tasks read files.  Usernames with a
    slash lie in subfolders.  Other files are ignored.
    """
    names = spark.range(1, numPartitions=1).mapInPandas(_list(folder), "path string")
    spread = names.repartition(spark.sparkContext.defaultParallelism, "path")
    return spread.mapInPandas(_read(folder), "path string, content string")


def load_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder of journals, flat or written by this library.

    A flat folder has a subfolder ``data`` with one file per user.  The
    journals that the library writes may lie in several files and runs, and
    each reads as one journal in the order written.
    """
    files, root = open_folder(folder)
    if files.get_file_info(f"{root}/{JOURNALS}").type == fs.FileType.Directory:
        return parse_records(read_flat_folder(spark, folder)).select(*RECORD_COLUMNS)
    return read_journal_folder(spark, folder)
