"""Folder sources: headed CSV drop folders, workbooks and remote folders.

Files are listed on the driver (names only) and read by executors.  CSV
folders are parsed by Spark in one scan, and columns bind by each file's
header, so files may order them differently.  Workbooks and
mixed remote folders are read as bytes (``binaryFile``) and decoded inside
tasks with :mod:`returnflow.sources.decoders`; a file that cannot be decoded
becomes one error row and does not stop the others.
"""

from __future__ import annotations

import csv
import logging
import os
import posixpath
import tempfile
import threading
import zipfile
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

from returnflow.plans.common import union_all
from returnflow.session import path_exists

log = logging.getLogger(__name__)

_shipped: set[str] = set()
_shipping = threading.Lock()

_FEW_FILES = 32  # so many are opened sooner than a job starts
_LISTED_PER_LOOK = 64  # files that a listing finds in the time of a look at one path
_SMALL_FILE = 1 << 20  # bytes
_CSV = {"escape": '"', "mode": "PERMISSIVE", "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A quoted value may hold line breaks and doubled quotes; a quote within an unquoted one is text.
_CSV_VALUE = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,\n]*+'
_CSV_RECORD = rf"(?=[^\n]){_CSV_VALUE}(?:,{_CSV_VALUE})*+"
# file_name_of() for the file of a scanned row
_FILE_NAME = r"url_decode(replace(regexp_extract(_metadata.file_path, r'([^/]*)\z', 1), '+', '%2B'))"


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the executors' Python path once per Spark context."""
    sc = spark.sparkContext
    with _shipping:
        if sc.applicationId in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="returnflow-pkg-"), "returnflow.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for root, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


def file_name_of(path_col) -> F.Column:
    """Base name of a file path as Spark reports it, URL-decoded ('+' kept)."""
    base = F.regexp_extract(path_col, r"([^/]*)\z", 1)
    return F.url_decode(F.replace(base, F.lit("+"), F.lit("%2B")))


def _names_in(files: DataFrame, folder: str) -> list[str]:
    """Names of the visible files directly inside a scanned folder, fetched from the JVM as one text rather than one by one."""
    jvm = files.sparkSession.sparkContext._jvm
    found = files._jdf.inputFiles()
    depth = jvm.org.apache.hadoop.fs.Path(folder).depth()
    paths = (urlsplit(url).path for url in jvm.org.apache.hadoop.util.StringUtils.join("\n", found).split("\n") if url)
    names = (unquote(posixpath.basename(path)) for path in paths if path.count("/") == depth + 1)
    return [name for name in names if not name.startswith((".", "_"))]


def list_files(spark: SparkSession, folder: str,
               extensions: Sequence[str] | None = None) -> list[str]:
    """Files directly inside ``folder`` (no subfolders), optionally by extension (any case)."""
    if not path_exists(spark, folder):
        return []
    names = sorted(_names_in(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder), folder))
    if extensions is not None:
        exts = tuple(e.lower() for e in extensions)
        names = [n for n in names if n.lower().endswith(exts)]
    return [f"{folder.rstrip('/')}/{n}" for n in names]


def _first_line(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return None
    return line.lstrip("\ufeff")


def read_csv_folder(spark: SparkSession, folder: str, columns: Sequence[str],
                    headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Every headed CSV file directly in ``folder``, or those in ``headers``; see :func:`read_csv_files`."""
    return read_csv_files(spark, list_files(spark, folder, [".csv"]) if headers is None else sorted(headers), columns, headers)


def _direct_children(spark: SparkSession, folder: str) -> F.Column:
    """Whether a scanned file lies directly in ``folder`` and isn't hidden; Spark then opens no others."""
    depth = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).depth()
    return F.col("_metadata.file_path").rlike(rf"\A[^/:]+:(//[^/]*)?(/[^/]+){{{depth}}}/[^/._][^/]*\z")


def _by_folder(paths: Sequence[str]) -> dict[str, list[str]]:
    folders: dict[str, list[str]] = {}
    for path in paths:
        folders.setdefault(posixpath.dirname(path), []).append(path)
    return folders


def _load(spark: SparkSession, reader: DataFrameReader, folder: str, paths: Sequence[str]) -> DataFrame:
    """Scan files of one folder.

    Many files are found by listing the folder once: Spark's look at each path
    takes about ten times as long.  It then opens just the files asked for.
    """
    if len(paths) > _FEW_FILES:
        wanted = {posixpath.basename(path) for path in paths}
        files = reader.option("recursiveFileLookup", True).load(folder)
        there = set(_names_in(files, folder))
        if wanted <= there and len(there) < _LISTED_PER_LOOK * len(wanted):
            files = files.where(_direct_children(spark, folder))
            others = there - wanted
            chosen, negate = (others, "NOT") if len(others) < len(wanted) else (wanted, "")
            if chosen:  # as one SQL text, since many single literals take long to build
                names = ", ".join("'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in sorted(chosen))
                files = files.where(f"{_FILE_NAME} {negate} IN ({names})")
            return files
    return reader.load(list(paths))


def _first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """First line of each CSV file, read by executors; none for files that are empty or can't be read.

    Small files are read whole, which takes a fraction of the time that opening them as lines does.
    """
    found = {}
    for folder, own in _by_folder(paths).items():
        def scan(kind: str, folder: str = folder, own: list[str] = own) -> DataFrame:
            return _load(spark, spark.read.format(kind).option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True), folder, own)

        def keep(lines: DataFrame, own: list[str] = own) -> None:
            read = lines.select(file_name_of("path").alias("name"), F.make_valid_utf8("line").alias("line")).toArrow()
            by_name = dict(zip(read["name"].to_pylist(), read["line"].to_pylist(), strict=True))
            found.update({path: by_name[name].lstrip("\ufeff") for path in own if (name := posixpath.basename(path)) in by_name})

        try:
            text = F.substring_index(F.col("content").cast("string"), "\n", 1)
            keep(scan("binaryFile").where(F.col("length") <= _SMALL_FILE)
                 .select(F.col("_metadata.file_path").alias("path"), F.substring_index(text, "\r", 1).alias("line")))
            if any(path not in found for path in own):
                keep(scan("text").where(f"_metadata.file_size > {_SMALL_FILE} AND _metadata.file_block_start = 0")
                     .select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("place"))
                     .groupBy("path").agg(F.min_by("value", "place").alias("line")))
        except AnalysisException:  # a file is gone; opening each tells which
            continue
    return found


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> tuple[dict[str, tuple[str, ...]], dict[str, str]]:
    """Column names of each headed CSV file; and an error for each file that cannot be opened.

    An empty file has no names.  Executors read the first lines of many files;
    the driver opens just a few files, or those in which no line was found.
    """
    lines = _first_lines(spark, paths) if len(paths) > _FEW_FILES else {}

    def header_of(path: str):
        try:
            line = lines[path] if path in lines else _first_line(spark, path)
            return path, tuple(h.strip() for h in next(csv.reader([line]))) if line else (), None
        except Exception as exc:  # reported by the caller
            return path, None, f"{type(exc).__name__}: {exc}".splitlines()[0]

    with ThreadPoolExecutor(max_workers=min(32, max(1, len(paths)))) as pool:
        found = list(pool.map(header_of, paths))
    return {p: names for p, names, error in found if error is None}, {p: error for p, _, error in found if error}


def read_csv_files(spark: SparkSession, paths: Sequence[str], columns: Sequence[str],
                   headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The headed CSV files in ``paths``, columns bound by header name.

    Returns ``file_name`` plus ``columns`` as strings (absent ones NULL,
    extra ones ignored).  Values keep surrounding spaces and embedded line
    breaks.  ``headers`` gives the files' column names if they are known or
    are to be read under other ones.  Files that cannot be opened or have no
    header are skipped and reported in the log.
    """
    if headers is None:
        headers, unopened = csv_headers(spark, paths)
        for path, error in unopened.items():
            log.warning("skipping unreadable file %s: %s", path, error)
    for path in paths:
        if path in headers and not headers[path]:
            log.warning("skipping file without a header: %s", path)
    frames = [_bound_rows(spark, folder, {path: headers[path] for path in own}, columns)
              for folder, own in _by_folder([path for path in paths if headers.get(path)]).items()]
    if not frames:
        return spark.createDataFrame(
            [], StructType([StructField(c, StringType()) for c in ("file_name", *columns)]))
    return union_all(frames)


def _records(files: DataFrame) -> DataFrame:
    """``file_name, record`` of whole CSV files, without their first record; blank lines are none."""
    text = F.col("content").cast("string")
    lines = F.replace(text, F.regexp_extract(text, r"\r\n?|\n", 0), F.lit("\n"))
    found = in_few_tasks(files.select(file_name_of(F.col("_metadata.file_path")).alias("file_name"), "content")).select(
        "file_name", F.regexp_extract_all(lines, F.lit(_CSV_RECORD), F.lit(0)).alias("records"))
    return found.select("file_name", F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record"))


def _rows_by_place(spark: SparkSession, folder: str, paths: Sequence[str], fields: list[str]) -> DataFrame:
    """``file_name`` and ``fields`` of a folder's CSV files, whatever their headers say.

    Small files are read whole, since opening one as CSV takes longer than all its rows.
    """
    schema = ", ".join(f"{f} string" for f in fields)
    small, large = (f"_metadata.file_size {sign} {_SMALL_FILE}" for sign in ("<=", ">"))
    whole = _load(spark, spark.read.format("binaryFile"), folder, paths)
    rows = _records(whole.where(small)).select(
        "file_name", F.from_csv("record", schema, _CSV).alias("row")).select("file_name", "row.*")
    if whole.where(large).select("path").rdd.getNumPartitions():  # known from the listing
        reader = spark.read.format("csv").schema(schema).option("header", True).options(**_CSV)
        rows = rows.unionByName(_load(spark, reader, folder, paths).where(large).select(
            file_name_of(F.col("_metadata.file_path")).alias("file_name"), *fields))
    return rows


def _bound_rows(spark: SparkSession, folder: str, headers: dict[str, tuple[str, ...]], columns: Sequence[str]) -> DataFrame:
    """Rows of a folder's CSV files in one scan, by place; each file's header says which column is where."""
    layouts = {names: number for number, names in enumerate(dict.fromkeys(headers.values()))}
    fields = [f"__c{i}" for i in range(max(map(len, layouts)))]
    rows = _rows_by_place(spark, folder, list(headers), fields)
    places = [[{n: i for i, n in enumerate(names)}.get(c) for c in columns] for names in layouts]
    if len(layouts) == 1:
        return rows.select("file_name", *[(F.lit(None).cast("string") if i is None else F.col(fields[i])).alias(c)
                                          for i, c in zip(places[0], columns, strict=True)])
    files = spark.createDataFrame(pa.table({
        "file_name": [posixpath.basename(path) for path in headers], "__layout": [layouts[names] for names in headers.values()]}))
    known = spark.createDataFrame(list(enumerate(places)), "__layout long, __places array<int>")
    bound = rows.join(files.join(F.broadcast(known), "__layout"), "file_name").withColumn("__values", F.array(*fields))
    return bound.select("file_name", *[F.get("__values", F.col("__places")[k]).alias(c) for k, c in enumerate(columns)])


def binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_name, content) for the given files, read by executors."""
    if not paths:
        return spark.createDataFrame([], "file_name string, content binary")
    return union_all(_load(spark, spark.read.format("binaryFile"), folder, own).select(file_name_of("path").alias("file_name"), "content")
                     for folder, own in _by_folder(paths).items())


def binary_folder(spark: SparkSession, folder: str, extensions: Sequence[str]) -> DataFrame:
    """(file_name, content) of the files directly in ``folder`` with one of the extensions, in any case.

    The folder is listed once, where :func:`binary_files` looks at each path.
    """
    if not path_exists(spark, folder):
        return binary_files(spark, [])
    endings = ["*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in e) for e in extensions]
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
           .option("pathGlobFilter", "{" + ",".join(endings) + "}").load(folder))
    return raw.where(_direct_children(spark, folder)).select(file_name_of("path").alias("file_name"), "content")


def in_batches(tables: Iterator[list[list]], rows: int = 10_000) -> Iterator[list[list]]:
    """Join small tables, each a list of columns, into tables of about ``rows`` rows."""
    joined: list[list] = []
    for table in tables:
        if not joined:
            joined = [list(column) for column in table]
        else:
            for column, more in zip(joined, table, strict=True):
                column.extend(more)
        if len(joined[0]) >= rows:
            yield joined
            joined = []
    if joined:
        yield joined


def in_few_tasks(files: DataFrame) -> DataFrame:
    """Scanned files in some tasks per core: Spark gives a task 32 small files, fewer than its start is worth."""
    return files.coalesce(16 * files.sparkSession.sparkContext.defaultParallelism)


def _columns_decoder(columns: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from returnflow.sources.decoders import DecodeError, decode_file

        out_names = ["file_name", "error", *columns]

        def decoded() -> Iterator[list[list]]:
            for batch in batches:
                for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content"), strict=True):
                    try:
                        header, rows = decode_file(name, content.as_py())
                    except DecodeError as exc:
                        yield [[name], [str(exc)], *[[None]] * len(columns)]
                        continue
                    pos = {h.strip(): i for i, h in enumerate(header)}
                    places = [pos.get(c, len(header)) for c in columns]
                    yield [[name] * len(rows), [None] * len(rows),
                           *[[r[i] if i < len(r) else None for r in rows] for i in places]]

        for parts in in_batches(decoded()):
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()) for values in parts], out_names)
    return decode


def decode_columns(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode ``(file_name, content)`` rows into ``file_name, error`` and ``columns``.

    Columns bind by header name; a file that cannot be decoded gives one row
    with ``error`` set and NULL columns.
    """
    ensure_importable(files.sparkSession)
    schema = StructType([StructField(n, StringType()) for n in ("file_name", "error", *columns)])
    return in_few_tasks(files).mapInArrow(_columns_decoder(list(columns)), schema)


RECORD_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("row_no", IntegerType()),
    StructField("record", MapType(StringType(), StringType())),
    StructField("error", StringType()),
])


def scan_folder_files(spark: SparkSession, folder: str, columns: Sequence[str],
                      extensions: Sequence[str] = (".csv", ".xlsx")) -> DataFrame:
    """Decode every data file directly in ``folder`` (any URI Hadoop can open)."""
    return decode_columns(binary_folder(spark, folder, extensions), columns)
