"""Raw file listings and previews, computed by the executors.

Listing uses Spark's ``binaryFile`` source with only the path, length and modification time
selected, so no file content is read. Previews open each file through Arrow's file system layer
(local paths, HDFS and object stores alike) and read only as many bytes as the first lines need.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes read per request while looking for line ends in a preview.
PREVIEW_CHUNK = 64 * 1024


# Store schemes that Arrow knows by another name than Hadoop.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfs"}


def arrow_location(path: str) -> tuple[str | None, str]:
    """A path as Spark reports it (names unescaped) as what Arrow opens: a URI, or None and a local path."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return None, path
    if scheme in ("file", "dbfs"):
        return None, ("/dbfs/" if scheme == "dbfs" else "/") + rest.lstrip("/")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/@:')}", ""


def open_location(path: str):
    """The Arrow file system that holds ``path`` and the path inside it."""
    import pyarrow.fs as pafs

    uri, local = arrow_location(path)
    return pafs.FileSystem.from_uri(uri) if uri else (pafs.LocalFileSystem(), local)


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Data files under a folder or glob: (path, length, modified).

    Directories, empty files and names starting with '_' or '.' (commit markers, checksums)
    are not listed.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    listing = reader.load(path).select("path", "length", F.col("modificationTime").alias("modified"))
    return listing.filter(F.col("length") > 0)


def spread_paths(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """Spread a listing over the cluster's task slots, one task per file where possible; a
    listing of small files otherwise lands in a single partition."""
    return paths.repartition(spark.sparkContext.defaultParallelism)


def file_heads(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of every data file under ``path``: (path, line_no, line), the line
    exactly as stored (decoded as UTF-8) without its terminator."""
    files = spread_paths(spark, list_files(spark, path).select("path"))

    def heads(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for p in pdf["path"]:
                fs, inner = open_location(p)
                buf = b""
                with fs.open_input_stream(inner) as f:
                    while buf.count(b"\n") < n:
                        chunk = f.read(PREVIEW_CHUNK)
                        if not chunk:
                            break
                        buf += chunk
                lines = buf.split(b"\n")
                complete = lines[:-1] if buf.count(b"\n") >= n or not lines[-1] else lines
                for i, raw in enumerate(complete[:n]):
                    if raw.endswith(b"\r"):
                        raw = raw[:-1]
                    out.append((p, i + 1, raw.decode("utf-8", errors="replace")))
            yield pd.DataFrame(out, columns=["path", "line_no", "line"])

    return files.mapInPandas(heads, "path string, line_no int, line string")
