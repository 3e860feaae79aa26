"""Whole-file sinks: named files written by the executors."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` (local when it names none) and the path in it."""
    if path.startswith(("/", "file:")):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


def stream_json_arrays(folder: str, name_format: str):
    """A ``mapInArrow`` function writing sorted ``(subject, year, ..., card)`` rows as JSON arrays.

    Rows must arrive grouped by (subject, year); each group becomes the file
    ``name_format % (subject, year)`` holding ``[card, card, ...]``, written as
    the rows stream by.
    """
    target = folder.rstrip("/")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = file_system(target)
        fs.create_dir(base, recursive=True)
        key, out, count = None, None, 0
        names, counts = [], []

        def close():
            if out is not None:
                out.write(b"]")
                out.close()
                names.append(name_format % key)
                counts.append(count)

        for batch in batches:
            for subject, year, card in zip(batch.column("subject").to_pylist(), batch.column("year").to_pylist(),
                                           batch.column("card").to_pylist()):
                if (subject, year) != key:
                    close()
                    key, count = (subject, year), 0
                    out = fs.open_output_stream(f"{base}/{name_format % key}")
                    out.write(b"[")
                out.write((b"," if count else b"") + card.encode("utf-8"))
                count += 1
        close()
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(counts, pa.int64())],
                              names=["file_name", "n_items"])

    return write


CHUNK_BYTES = 1 << 20
BETWEEN_ITEMS = re.compile(r"[\s,]*")


def json_array_items(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[str]:
    """The text of each object in a JSON array file, read piece by piece; ValueError if it is no such array."""
    decoder, text = json.JSONDecoder(), codecs.getincrementaldecoder("utf-8-sig")("replace")
    rest, data = "", b" "
    while data and not rest:
        data = stream.read(chunk_bytes)
        rest = text.decode(data, not data).lstrip()
    if not rest.startswith("["):
        raise ValueError("the file holds no JSON array")
    rest = rest[1:]
    while True:
        place = BETWEEN_ITEMS.match(rest).end()
        while rest.startswith("{", place):
            try:
                _, end = decoder.raw_decode(rest, place)
            except json.JSONDecodeError:
                break  # more of the file is needed
            yield rest[place:end]
            place = BETWEEN_ITEMS.match(rest, end).end()
        if rest.startswith("]", place):
            return
        if not data or (place < len(rest) and rest[place] != "{"):
            raise ValueError("the file ends or goes on with something else than an object")
        data = stream.read(chunk_bytes)
        rest = rest[place:] + text.decode(data, not data)


def read_json_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` function turning paths into rows ``file, pos, item``, a thousand at a time.

    A file is never held whole, and a broken one gives the items before its fault.
    """
    def packed(name: str, first: int, items: list[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([name] * len(items), pa.string()), pa.array(range(first, first + len(items)), pa.int32()),
                                pa.array(items, pa.string())], names=["file", "pos", "item"])

    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, base = file_system(path)
            name, done, items = path.rpartition("/")[2], 0, []
            with fs.open_input_stream(base) as stream:
                try:
                    for item in json_array_items(stream):
                        items.append(item)
                        if len(items) == 1000:
                            yield packed(name, done, items)
                            done, items = done + len(items), []
                except ValueError:
                    pass
            yield packed(name, done, items)
