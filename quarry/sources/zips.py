"""Zip archives as tables, read in parallel across archives.

Each archive is opened through Arrow's file system layer as a seekable file: listing members
reads only the central directory, and extracting a member streams it in batches of records.
Nothing is extracted to disk and no archive is loaded whole into memory. Work is parallel across
archives, not within one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import list_files, open_location, spread_paths

# Records per batch handed from a reading task to Spark.
RECORD_BATCH = 10_000


def zip_members(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file member of every zip archive in ``folder``: (archive, member, size), the
    member's full name inside the archive and its uncompressed size. Directory entries are not
    listed; files that are not zip archives are skipped."""
    files = spread_paths(spark, list_files(spark, folder, recursive=False).select("path"))

    def members(batches):
        import zipfile

        import pandas as pd

        for pdf in batches:
            out = []
            for p in pdf["path"]:
                fs, inner = open_location(p)
                with fs.open_input_file(inner) as f:
                    try:  # a file too short for a zip trailer makes Arrow reject the probe's seek
                        is_zip = f.size() >= 22 and zipfile.is_zipfile(f)
                    except Exception:
                        is_zip = False
                    if not is_zip:
                        continue
                    f.seek(0)
                    with zipfile.ZipFile(f) as z:
                        out += [(p, i.filename, i.file_size) for i in z.infolist() if not i.is_dir()]
            yield pd.DataFrame(out, columns=["archive", "member", "size"])

    return files.mapInPandas(members, "archive string, member string, size long")


def zip_csv_records(spark: SparkSession, folder: str, member_name: str, sep: str = ",",
                    encoding: str = "utf-8") -> DataFrame:
    """Records of the CSV member whose base name is ``member_name`` (folders inside the archive
    ignored) in every zip archive of ``folder``: (archive, member, record_no, fields), fields
    being the record's values as text, an empty field read as NULL. Quoted fields may hold the
    separator or line breaks."""
    files = spread_paths(spark, list_files(spark, folder, recursive=False).select("path"))

    def records(batches):
        import csv
        import io
        import posixpath
        import zipfile

        import pandas as pd

        cols = ["archive", "member", "record_no", "fields"]
        for pdf in batches:
            for p in pdf["path"]:
                fs, inner = open_location(p)
                with fs.open_input_file(inner) as f:
                    try:  # a file too short for a zip trailer makes Arrow reject the probe's seek
                        is_zip = f.size() >= 22 and zipfile.is_zipfile(f)
                    except Exception:
                        is_zip = False
                    if not is_zip:
                        continue
                    f.seek(0)
                    with zipfile.ZipFile(f) as z:
                        for info in z.infolist():
                            if info.is_dir() or posixpath.basename(info.filename) != member_name:
                                continue
                            with z.open(info) as raw:
                                text = io.TextIOWrapper(raw, encoding=encoding, newline="")
                                batch = []
                                for n, rec in enumerate(csv.reader(text, delimiter=sep), start=1):
                                    batch.append((p, info.filename, n, [v if v != "" else None for v in rec]))
                                    if len(batch) >= RECORD_BATCH:
                                        yield pd.DataFrame(batch, columns=cols)
                                        batch = []
                                if batch:
                                    yield pd.DataFrame(batch, columns=cols)

    return files.mapInPandas(records, "archive string, member string, record_no long, fields array<string>")


def zip_csv_table(spark: SparkSession, folder: str, member_name: str, names: list[str], sep: str = ",",
                  infer: bool = True) -> DataFrame:
    """The named CSV member of the archives in ``folder`` as a headerless table with columns
    ``names`` (by position), typed by inspecting the content when ``infer`` is set."""
    from quarry.sources.csv import infer_and_cast

    recs = zip_csv_records(spark, folder, member_name, sep)
    table = recs.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(names)])
    return infer_and_cast(table, names) if infer else table
