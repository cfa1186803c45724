"""Payload lists: one payload per line, from a table of lines or from the list files themselves."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..tables import qualified_path

# Files whose name ends so hold URLs: they are stripped before the comment test.
URL_LIST_SUFFIX = "urls.txt"


def payload_lines(lines: DataFrame, comment_prefix: str | None = "#", url_lists: bool = True) -> DataFrame:
    """Clean payload strings from ``line_id, file_name, line`` rows.

    In an ordinary list a line is dropped when its unstripped first character
    is the comment prefix or when it is blank after stripping Unicode white
    space (a byte-order mark is a character, not space).  URL lists are
    stripped first and then tested, unless ``url_lists`` is off.  Repeats are kept, each with its line_id.
    """
    value = strip_space("line")
    is_url_list = F.col("file_name").endswith(URL_LIST_SUFFIX) & F.lit(url_lists)
    keep = F.length(value) > 0
    if comment_prefix:
        keep = keep & ~F.when(is_url_list, value.startswith(comment_prefix)).otherwise(
            F.col("line").startswith(comment_prefix)
        )
    return lines.where(keep).select("line_id", "file_name", value.alias("value"))


def payload_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(names, files): ``file_name`` of every file below a folder, and ``file_name, content`` of those that hold anything.

    The name is the path within the folder.  Files are read whole, as Spark's text reader would drop a
    byte-order mark at the start of a file; each must stay below Spark's limit for binary files, 2 GB.
    """
    root = qualified_path(spark, folder).rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    # Spark reads no rows from empty files, but it has them in the list that it keeps for the read.
    below = len(urlsplit(root).path)
    names = [(unquote(urlsplit(uri).path)[below:],) for uri in files.inputFiles()]
    return spark.createDataFrame(names, "file_name string"), files.select(F.substr("path", F.lit(len(root) + 1)).alias("file_name"), "content")


def file_lines(files: DataFrame) -> DataFrame:
    """``file_name, line_id, line`` of UTF-8 files; ``line_id`` counts a file's lines from 1.

    A line ends at ``\\n``, ``\\r\\n`` or ``\\r``.  Bytes that aren't UTF-8 become replacement characters.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    lines = files.select("file_name", F.posexplode(F.split(text, "\r\n|\r|\n")).alias("line_id", "line"))
    return lines.select("file_name", (F.col("line_id") + 1).cast("long").alias("line_id"), "line")
