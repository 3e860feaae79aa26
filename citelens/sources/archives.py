"""Yearly record archives: members, junk filtering and byte decoding.

A member row is ``archive, name, year, content``; ``name`` is the path
inside the archive (``YEAR/ID``) and the record id is its last part.
"""

from __future__ import annotations

import codecs
import zipfile
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelens.sources.files import file_system

# Operating-system litter found in archives.
MAC_FORK_FOLDER = "__MACOSX"
FINDER_FILE = ".DS_Store"

MEMBER_SCHEMA = "archive string, year int, name string, content binary"


def is_junk(name: Column | str = "name") -> Column:
    """Member names of operating-system junk files."""
    n = F.col(name) if isinstance(name, str) else name
    return n.contains(MAC_FORK_FOLDER) | n.endswith(FINDER_FILE)


def record_id(name: Column | str = "name") -> Column:
    """The part of the member name after the last slash."""
    n = F.col(name) if isinstance(name, str) else name
    return F.substring_index(n, "/", -1)


def usable_members(files: DataFrame) -> DataFrame:
    """Members that are neither junk nor empty."""
    return files.where(~is_junk("name") & (F.octet_length("content") > 0))


def scan_record_files(files: DataFrame) -> DataFrame:
    """Usable record files with id, year and size; copies give one row.

    Copies are removed after the content has been reduced to its length,
    so the shuffle carries only names and numbers.
    """
    return (
        usable_members(files)
        .select("archive", "name", record_id("name").alias("id"), "year",
                F.octet_length("content").cast("bigint").alias("n_bytes"))
        .dropDuplicates(["archive", "name"])
    )


# Repeated members' names are sent to all tasks up to this number of them: some 100 bytes each.
BROADCAST_NAMES = 500_000


def once_each(files: DataFrame, broadcast_names: int = BROADCAST_NAMES) -> DataFrame:
    """``files`` without copies of a member; contents are moved only for members that have copies.

    The repeated names are found first, from the names alone.  Up to
    ``broadcast_names`` of them are compared where the files are read;
    more than that are joined by a shuffle.
    """
    key = ["archive", "name"]
    repeated = files.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)
    names = repeated.limit(broadcast_names + 1).count()
    if names == 0:
        return files
    if names <= broadcast_names:
        repeated = F.broadcast(repeated)
    return files.join(repeated, key, "left_anti").unionByName(files.join(repeated, key, "left_semi").dropDuplicates(key))


def _bom(prefix_hex: str) -> Column:
    n = len(prefix_hex) // 2
    return F.expr(f"substring(content, 1, {n}) = X'{prefix_hex}'")


@F.pandas_udf(T.StringType())
def decode_utf16(content: pd.Series) -> pd.Series:
    """UTF-16 text behind its byte-order mark; other rows are passed as NULL and cost nothing."""
    return content.map(lambda c: None if c is None else bytes(c).decode("utf-16", "replace"))


def decode_bytes(content: bytes) -> str:
    """One byte value as text, by the rules of :func:`decode_columns`."""
    if content.startswith(codecs.BOM_UTF8):
        return content[3:].decode("utf-8", "replace")
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("iso-8859-1")


def decode_columns(content: str = "content") -> tuple[Column, Column]:
    """``(encoding, text)`` of a byte column; never fails.

    A UTF-8 byte-order mark means UTF-8, ``FF FE`` / ``FE FF`` UTF-16 in
    that byte order; otherwise valid UTF-8 is UTF-8 and anything else is
    read as ISO-8859-1.  The mark is not part of the text.  Whatever UTF-16
    can't decode becomes U+FFFD.
    """
    c = F.col(content)
    utf8_bom, le_bom, be_bom = _bom("EFBBBF"), _bom("FFFE"), _bom("FEFF")
    after_bom8 = F.expr(f"substring({content}, 4)")
    as_utf8 = c.cast("string")
    encoding = (
        F.when(utf8_bom, "utf-8")
        .when(le_bom | be_bom, "utf-16")
        .when(F.is_valid_utf8(as_utf8), "utf-8")
        .otherwise("iso-8859-1")
    )
    text = (
        F.when(utf8_bom, F.make_valid_utf8(after_bom8.cast("string")))
        .when(le_bom | be_bom, decode_utf16(F.when(le_bom | be_bom, c)))
        .when(F.is_valid_utf8(as_utf8), as_utf8)
        .otherwise(F.decode(c, "ISO-8859-1"))
    )
    return encoding, text


def decode_documents(files: DataFrame) -> DataFrame:
    """Usable members decoded to text, one row per distinct member."""
    encoding, text = decode_columns()
    return once_each(usable_members(files)).select("archive", "name", encoding.alias("encoding"), text.alias("text"))


# Members of one archive are read in chunks of at most this many uncompressed bytes.
CHUNK_BYTES = 64 << 20
CHUNK_SCHEMA = "year int, path string, first long, last long"


def _open(path: str):
    fs, local = file_system(path)
    return fs.open_input_file(local)


def _list_chunks(chunk_bytes: int):
    """Split every archive's member list into chunks of at most ``chunk_bytes``."""
    schema = pa.schema([("year", pa.int32()), ("path", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _chunk_batch(batch, chunk_bytes, schema)

    return run


def _chunk_batch(batch: pa.RecordBatch, chunk_bytes: int, schema: pa.Schema) -> pa.RecordBatch:
    rows: dict[str, list] = {"year": [], "path": [], "first": [], "last": []}
    for year, path in zip(batch.column("year").to_pylist(), batch.column("path").to_pylist()):
        with _open(path) as f, zipfile.ZipFile(f) as zf:
            infos = zf.infolist()
            first, size = 0, 0
            for i, info in enumerate(infos):
                size += info.file_size
                if size >= chunk_bytes or i == len(infos) - 1:
                    for key, value in (("year", year), ("path", path), ("first", first), ("last", i)):
                        rows[key].append(value)
                    first, size = i + 1, 0
    return pa.record_batch([pa.array(rows[f.name], f.type) for f in schema], schema=schema)


# A chunk's members are handed on whenever this many bytes of them are read.
PART_BYTES = 4 << 20


def _read_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each chunk, in Arrow batches of a few megabytes."""
    def packed(archive: str, year: int, names: list[str], contents: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([archive] * len(names), pa.string()), pa.array([year] * len(names), pa.int32()),
                                pa.array(names, pa.string()), pa.array(contents, pa.binary())],
                               names=["archive", "year", "name", "content"])

    for batch in batches:
        for year, path, first, last in zip(*(batch.column(c).to_pylist() for c in ("year", "path", "first", "last"))):
            archive, names, contents, size = path.rpartition("/")[2], [], [], 0
            with _open(path) as f, zipfile.ZipFile(f) as zf:
                for info in zf.infolist()[first:last + 1]:
                    if info.is_dir():
                        continue
                    names.append(info.filename)
                    contents.append(zf.read(info))
                    size += info.file_size
                    if size >= PART_BYTES:
                        yield packed(archive, year, names, contents)
                        names, contents, size = [], [], 0
            yield packed(archive, year, names, contents)


def find_archives(spark: SparkSession, folder: str, pattern: str = "records_*.zip") -> DataFrame:
    """(archive, year, path) of the yearly zip archives in ``folder``; no rows if it is missing or empty.

    The year is taken from the digits of the file name.  File contents aren't read.
    """
    try:
        files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "archive string, year int, path string")
    return files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("archive"),
                        F.regexp_extract("path", r"([0-9]{4})[^/]*$", 1).cast("int").alias("year"), "path")


def archive_members(found: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(archive, year, name, content) of every member of the archives in ``found``.

    Each archive's member list is cut into chunks of bounded size, the
    chunks are spread over the cluster, and each task reads its members
    straight from the archive, so an archive is never held whole in memory
    and a large one is unzipped by many tasks.
    """
    chunks = found.select("year", "path").mapInArrow(_list_chunks(chunk_bytes), CHUNK_SCHEMA)
    cores = found.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(cores).mapInArrow(_read_chunks, MEMBER_SCHEMA)


def read_archives(spark: SparkSession, folder: str, years: Sequence[int] | None = None,
                  pattern: str = "records_*.zip", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per member of the yearly zip archives in ``folder``.

    Years without an archive contribute nothing; see :func:`archive_members`.
    """
    found = find_archives(spark, folder, pattern)
    if years is not None:
        found = found.where(F.col("year").isin(list(years)))
    return archive_members(found, chunk_bytes).select("year", "name", "content")
