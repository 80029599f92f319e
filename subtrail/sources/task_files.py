"""Byte-level file I/O on executors, for cases that Spark's built-in data sources do not support.

Files are opened through PyArrow, with one client per task and file system. PyArrow reads its
credentials from the executor environment, not from Spark's Hadoop configuration.
"""

import bisect
import bz2
import codecs
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    make_valid_utf8,
    raise_error,
    when,
)

from subtrail.sources import files

# Pickle this module's functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 4 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

# Sanity limit: writers of length-prefixed blocks compress a few hundred kilobytes at a time.
_MAX_BLOCK_CHUNK_BYTES = 128 << 20


def read_file_lines(files_df: DataFrame) -> DataFrame:
    """Read the file at each ``path`` into one row per ``line``, passing other columns through.

    Files ending in ``.gz``, ``.bz2``, ``.deflate``, ``.snappy`` or ``.lz4`` are decompressed in
    chunks, and fail the query unless they decompress fully. Other files are read as plain text.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, fs, path in _iter_file_locations(batches):
            try:
                with fs.open_input_stream(path, compression=None) as raw:
                    for lines in _lines(_get_decompressor(path)(raw)):
                        passthrough = (
                            pa.repeat(col[0], len(lines)) for col in row.columns[1:]
                        )
                        columns = [*passthrough, pa.array(lines, pa.binary())]
                        yield pa.record_batch(columns, [*row.column_names[1:], "line"])
            except (OSError, zlib.error, pa.ArrowInvalid) as error:
                raise OSError(f"{path} cannot be read whole: {error}") from error

    passthrough_df = files_df.drop("path")
    schema = passthrough_df.withColumn("line", lit(None).cast("binary")).schema
    lines_df = files_df.select("path", *passthrough_df.columns).mapInArrow(
        read_partition, schema
    )
    return lines_df.withColumn("line", make_valid_utf8(F.col("line").cast("string")))


def write_files(bodies: DataFrame, root: str) -> None:
    """Write each row's ``body`` to its relative ``file_path`` under the new directory ``root``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, fs, path in _iter_file_locations(batches):
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(path, compression=None) as stream:
                stream.write(row["body"][0].as_py())
        return iter(())

    has_traversal = F.col("file_path").rlike(r"(?:^|/)\.\.(?:/|\z)")
    path_error = raise_error(format_string("%s leaves its folder", "file_path"))
    with files.new_output(bodies.sparkSession, root) as staging_path:
        files.make_folder(bodies.sparkSession, staging_path)
        path = when(has_traversal, path_error).otherwise(
            concat(lit(f"{staging_path}/"), "file_path")
        )
        run(
            bodies.select(path.alias("path"), "body").mapInArrow(
                write_partition, "path string"
            )
        )


def run(df: DataFrame) -> None:
    """Force evaluation of every row by writing the DataFrame to the ``noop`` sink."""
    df.write.format("noop").mode("append").save()


def _iter_file_locations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, FileSystem, str]]:
    """Yield each row with the PyArrow file system and path for its Hadoop-style ``path``."""
    clients: dict[str, tuple[FileSystem, str]] = {}
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            uri = urlsplit(quote(path, safe="/:@"))
            root = f"{'s3' if uri.scheme == 's3a' else uri.scheme}://{uri.netloc}/"
            if root not in clients:
                clients[root] = FileSystem.from_uri(root)
            fs, base_path = clients[root]
            yield batch.slice(row_index, 1), fs, base_path.rstrip("/") + unquote(
                uri.path
            )


def _lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Split byte chunks into batches of lines, stripping a leading byte order mark."""
    remainder, bom = b"", codecs.BOM_UTF8
    for chunk in chunks:
        buffer = remainder + chunk
        # A trailing carriage return may be the first half of a CRLF split across chunks.
        if end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1:
            yield buffer[:end].removeprefix(bom).splitlines()
            bom = b""
        remainder = buffer[end:]
    yield remainder.removeprefix(bom).splitlines()


def _get_decompressor(path: str) -> Callable[[pa.NativeFile], Iterator[bytes]]:
    return {
        "gz": partial(
            _decompress_streams, new_decoder=partial(zlib.decompressobj, _GZIP_FORMAT)
        ),
        "bz2": partial(_decompress_streams, new_decoder=bz2.BZ2Decompressor),
        "deflate": partial(_decompress_streams, new_decoder=zlib.decompressobj),
        "snappy": partial(_decompress_blocks, codec="snappy"),
        "lz4": partial(_decompress_blocks, codec="lz4_raw"),
    }.get(path.rpartition(".")[2], _read_plain_chunks)


def _read_plain_chunks(raw: pa.NativeFile) -> Iterator[bytes]:
    return iter(partial(raw.read, _CHUNK_BYTES), b"")


def _decompress_streams(raw: pa.NativeFile, new_decoder: Callable) -> Iterator[bytes]:
    """Decompress concatenated streams, failing on trailing garbage or a truncated last stream."""
    decoder, compressed = new_decoder(), b""
    while True:
        if decoder.eof:
            decoder, compressed = new_decoder(), decoder.unused_data or raw.read(
                _CHUNK_BYTES
            )
            if not compressed:
                return
        chunk = decoder.decompress(compressed, _CHUNK_BYTES)
        # At the output limit, zlib returns the unconsumed input, whereas bzip2 buffers it.
        compressed = getattr(decoder, "unconsumed_tail", b"")
        if chunk:
            yield chunk
        elif not decoder.eof and not (compressed := raw.read(_CHUNK_BYTES)):
            raise OSError("the archive ends early")


def _decompress_blocks(raw: pa.NativeFile, codec: str) -> Iterator[bytes]:
    """Decompress blocks, each an uncompressed length followed by length-prefixed chunks."""

    def read_exactly(size: int) -> bytes:
        if size > _MAX_BLOCK_CHUNK_BYTES or len(data := raw.read(size)) < size:
            raise OSError("a block is cut off or its length is wrong")
        return data

    while first_byte := raw.read(1):
        remaining = int.from_bytes(first_byte + read_exactly(3))
        while remaining:
            compressed = read_exactly(int.from_bytes(read_exactly(4)))
            chunk = _decompress_chunk(
                compressed, pa.Codec(codec), min(remaining, _MAX_BLOCK_CHUNK_BYTES)
            )
            remaining -= len(chunk)
            yield chunk


def _decompress_chunk(compressed: bytes, codec: pa.Codec, max_size: int) -> bytes:
    """Decompress a chunk whose uncompressed size is at most ``max_size``.

    The codec does not report that size, so binary search for the smallest buffer that fits.
    """

    def fits_in_buffer(size: int) -> bool:
        try:
            codec.decompress(compressed, size)
        except (OSError, pa.ArrowInvalid):
            return False
        return True

    size = (
        bisect.bisect_left(range(max_size), True, key=fits_in_buffer)
        if fits_in_buffer(max_size - 1)
        else max_size
    )
    return codec.decompress(compressed, size, asbytes=True)
