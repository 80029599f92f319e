"""Tests for text I/O, scratch storage and commits. The corrupt archives are synthetic."""

import bz2
import gzip
import random
import zlib
from functools import partial
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from subtrail.plans.catalog import QUERIES
from subtrail.settings import overridden
from subtrail.sources import files, task_files
from subtrail.sources.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    get_shared_folder,
)
from subtrail.sources.store import Store
from subtrail.sources.task_files import write_files
from subtrail.sources.text import (
    read_partitioned_lines,
    read_lines,
    split_inputs,
    stream_lines,
    write_lines,
)
from subtrail.streaming.counts import read_current_counts, start_day_counts
from tests.helpers import (
    assert_rows,
    get_executed_plan,
    make_df,
    compress_blocks,
    make_lines_df,
    collect_rows,
    stop,
    write_dataset,
    write_file,
)

SAMPLE_CONTENT = b"".join(b"%d\tkey\n" % number for number in range(2000))
CORRUPT_FILES = {
    "plain.gz": SAMPLE_CONTENT,
    "cut.gz": gzip.compress(SAMPLE_CONTENT)[:-20],
    "plain.bz2": SAMPLE_CONTENT,
    "header-only.bz2": bz2.compress(SAMPLE_CONTENT)[:7],
    "no-block.bz2": b"BZh9" + bytes(6) + bz2.compress(SAMPLE_CONTENT)[10:],
    "cut.bz2": bz2.compress(SAMPLE_CONTENT)[:-5],
    "zeroed.bz2": bz2.compress(SAMPLE_CONTENT)[:300]
    + bytes(8)
    + bz2.compress(SAMPLE_CONTENT)[308:],
    "second-stream.bz2": bz2.compress(SAMPLE_CONTENT)
    + b"X"
    + bz2.compress(SAMPLE_CONTENT)[1:],
    "plain.deflate": b"80" + SAMPLE_CONTENT,
    "cut.deflate": zlib.compress(SAMPLE_CONTENT)[:-2],
    "plain.snappy": SAMPLE_CONTENT,
    "cut.snappy": compress_blocks("snappy", [SAMPLE_CONTENT], [SAMPLE_CONTENT])[:-9],
    "plain.lz4": SAMPLE_CONTENT,
    "short.lz4": (len(SAMPLE_CONTENT) + 1).to_bytes(4)
    + compress_blocks("lz4_raw", [SAMPLE_CONTENT])[4:],
}

TWO_DAY_CONTENT = b"\xef\xbb\xbf1\tA\tmon\r\n2\t\xff\ttue"
CONTENT_BY_FILENAME = {
    "a.deflate": zlib.compress(TWO_DAY_CONTENT),
    "a.bz2": bz2.compress(TWO_DAY_CONTENT[:11])
    + bz2.compress(b"")
    + bz2.compress(TWO_DAY_CONTENT[11:]),
    "a.snappy": compress_blocks(
        "snappy",
        [TWO_DAY_CONTENT[:2], TWO_DAY_CONTENT[2:11]],
        [TWO_DAY_CONTENT[11:]],
        [],
    ),
    "a.lz4": compress_blocks(
        "lz4_raw", [TWO_DAY_CONTENT[:2], TWO_DAY_CONTENT[2:11]], [TWO_DAY_CONTENT[11:]]
    ),
    "a 10:00.gz": gzip.compress(TWO_DAY_CONTENT),
} | dict.fromkeys(
    ["a.zst", "a.gzip", "a.GZ", "a+%20.Bz2", "a 10:00.log", "lz4"], TWO_DAY_CONTENT
)

read_with_path = partial(read_lines, with_path=True)


def test_read_lines_handles_line_endings_bom_and_invalid_bytes(spark, tmp_path):
    path = write_file(tmp_path / "log", b"\xef\xbb\xbfa\r\nb\rc\n\nd\xff\x0b\xc2\x85")
    expected_lines = ["a", "b", "c", "", "d\ufffd\x0b\x85"]
    assert collect_rows(read_with_path(spark, path)) == [
        ("log", line) for line in expected_lines
    ]


def test_inputs_are_concatenated(spark, tmp_path):
    first_path = write_file(tmp_path / "in" / "a.log", ["a"])
    write_file(tmp_path / "in" / "sub" / "b.gz", gzip.compress(b"b"))
    inputs = f"{first_path},{tmp_path}/in,{tmp_path}/in/{{sub,other}}/*.gz"
    expected = [
        ("a.log", "a"),
        ("in/a.log", "a"),
        ("in/sub/b.gz", "b"),
        ("in/sub/b.gz", "b"),
    ]
    assert_rows(read_with_path(spark, inputs), expected)
    assert_rows(
        read_with_path(spark, f"{tmp_path}/in", recursive=False), [("in/a.log", "a")]
    )


def test_sibling_inputs_share_scan_and_duplicate_inputs_are_read_twice(spark, tmp_path):
    names = [f"{number}.log" for number in range(20)] + ["week1/a", "week10/a"]
    for name in names:
        write_file(tmp_path / name, [name])
    input_names = [*names, "0.log", "week1/a"]
    lines_df = read_with_path(
        spark, [f"{tmp_path}/{name.partition('/')[0]}" for name in input_names]
    )
    assert get_executed_plan(lines_df).count("FileScan") == 2
    assert_rows(lines_df, [(name, name) for name in input_names])


def test_hidden_file_filter_applies_only_below_input_path(spark, tmp_path):
    root = tmp_path / "_work" / "in"
    for name in ["a/seen", "a/_unseen", "a/.unseen", "_b/unseen", "a/_day=1/unseen"]:
        write_file(root / name, [name])
    for inputs in (f"{root}", f"{root}/", f"{root}/*/*"):
        assert_rows(read_with_path(spark, inputs), [("in/a/seen", "a/seen")])


def test_missing_inputs_raise_error(spark, tmp_path):
    existing_path = write_file(tmp_path / "log", ["a"])
    for missing_name in ("gone", "*.gone"):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            read_lines(spark, [existing_path, f"{tmp_path}/{missing_name}"])
    with pytest.raises(ValueError, match="at least one input"):
        read_lines(spark, [])


@pytest.mark.parametrize("name", CORRUPT_FILES)
def test_corrupt_archives_fail_even_with_ignore_corrupt_files(spark, tmp_path, name):
    write_file(tmp_path / name, CORRUPT_FILES[name])
    with (
        overridden(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}),
        pytest.raises((Py4JJavaError, PySparkException), match=name),
    ):
        read_lines(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "query",
    [
        "log_file_scan",
        "raw_files_to_reports",
        "raw_files_to_listing",
        "stream_daily_report",
    ],
)
def test_corrupt_bz2_block_marker_fails_before_commit(
    spark, tmp_path, monkeypatch, query
):
    content = b"".join(
        b"1\t%x\t2024-01-01 00:00:00\n" % hash((n,)) for n in range(10_000)
    )
    compressed = bytearray(bz2.compress(content, 1))
    bits = f"{int.from_bytes(compressed):0{8 * len(compressed)}b}"
    marker = f"{0x314159265359:048b}"
    compressed[bits.index(marker, len(bits) // 3) // 8 + 2] ^= 0xFF
    dataset = write_dataset(tmp_path, log_files=[("east/a.bz2", bytes(compressed))])
    monkeypatch.setattr(Store, "commit", stop)
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="a.bz2 cannot be read whole"
    ):
        QUERIES[query](spark, dataset).collect()


def test_codec_and_visibility_depend_only_on_file_name(spark, tmp_path, monkeypatch):
    visible_files = CONTENT_BY_FILENAME | dict.fromkeys(
        ["a._COPYING_", "only/a b._COPYING_", "b._COPYING_/a"], TWO_DAY_CONTENT
    )
    hidden_files = dict.fromkeys(
        ["_a._COPYING_", ".b/a._COPYING_", "_c=1/a.zst"], TWO_DAY_CONTENT
    )
    log_files = [
        (f"east/{name}", content)
        for name, content in (visible_files | hidden_files | {"empty.bz2": b""}).items()
    ]
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", stop)
    lines_df = QUERIES["log_file_scan"](
        spark, write_dataset(tmp_path, log_files=log_files)
    )
    expected_lines = ["1\tA\tmon", "2\t\ufffd\ttue"]
    assert_rows(
        lines_df,
        [(f"east/{name}", line) for name in visible_files for line in expected_lines],
    )


def test_stream_selects_codec_by_file_name(spark, tmp_path):
    log_files = [
        (f"top{n % 3}/{name}", content)
        for n, (name, content) in enumerate(CONTENT_BY_FILENAME.items())
    ]
    counts_df = QUERIES["stream_daily_report"](
        spark, write_dataset(tmp_path, log_files=log_files)
    )
    assert_rows(
        counts_df,
        [("mon", len(CONTENT_BY_FILENAME)), ("tue", len(CONTENT_BY_FILENAME))],
    )


def test_stream_logs_in_progress_copy_and_counts_it_once_after_rename(
    spark, tmp_path, caplog
):
    landing_dir = tmp_path / "landing"
    output_dir = f"{tmp_path}/out"
    write_file(landing_dir / "a._COPYING_", TWO_DAY_CONTENT)
    start_day_counts(
        stream_lines(spark, str(landing_dir)), output_dir
    ).awaitTermination()
    assert "a._COPYING_ is left out" in caplog.text
    (landing_dir / "a._COPYING_").rename(landing_dir / "a")
    start_day_counts(
        stream_lines(spark, str(landing_dir)), output_dir
    ).awaitTermination()
    assert_rows(read_current_counts(spark, output_dir), [("mon", 1), ("tue", 1)])


def test_large_archive_is_fully_read_in_small_chunks(spark, tmp_path, monkeypatch):
    content = bytes(random.Random(1).choices(b"abcdefgh\r\n", k=250_000))
    write_file(tmp_path / "run=1/a.bz2", bz2.compress(content, 1))
    write_file(tmp_path / "run=2/a", ["plain"])
    monkeypatch.setattr(task_files, "_CHUNK_BYTES", 333)
    expected = [(2, "plain"), *((1, line.decode()) for line in content.splitlines())]
    assert_rows(read_partitioned_lines(spark, str(tmp_path), "run bigint"), expected)


def test_split_inputs_ignores_commas_inside_glob_braces():
    assert split_inputs("a,b/{c,d}/*,e,") == ["a", "b/{c,d}/*", "e"]


def test_write_and_read_lines_round_trip(spark, tmp_path):
    lines = ["\ufefffirst", ' "quoted" \\ \t', "\ufeff", "ü"]
    write_lines(make_lines_df(spark, lines), f"{tmp_path}/out")
    actual_df = read_lines(spark, f"{tmp_path}/out").filter("line <> ''").select("line")
    assert_rows(actual_df, [(line,) for line in lines])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="leaves its folder"):
        write_files(
            make_df(spark, [("a/../../b", b"")], "log_files"), f"{tmp_path}/tree"
        )
    assert not list(tmp_path.iterdir())


def test_remove_own_rejects_paths_not_owned_by_current_run(spark, tmp_path):
    unowned_path = write_file(tmp_path / "theirs", ["a"])
    owned_path = files.new_owned_path(str(tmp_path), "own")
    for path in (unowned_path, str(tmp_path), f"{owned_path}/.."):
        with pytest.raises(PermissionError):
            files.remove_own(spark, path)
    assert (tmp_path / "theirs").exists()


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    outer_path = scratch_path(spark, "outer")
    files.make_folder(spark, outer_path)
    with scratch_scope():
        materialized_df = materialize(spark.range(3), "inner")
        inner_path = files.qualify_path(spark, materialized_df.inputFiles()[0])
        assert inner_path.startswith(
            files.qualify_path(spark, get_shared_folder(spark))
        )
        assert materialized_df.count() == 3
    assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_spark) == "hdfs:/shared"


def test_store_reads_only_committed_parts(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first_part = store.stage(spark.range(1))
    second_part = store.stage(spark.range(5, 6))
    assert_rows(Store(spark, str(tmp_path)).read("ids", "id bigint"), [])
    store.commit(append={"ids": [first_part]}, notes={"seen": 1})
    reopened_store = Store(spark, str(tmp_path))
    assert_rows(reopened_store.read("ids", "id bigint"), [(0,)])
    assert reopened_store.notes == {"seen": 1}
    assert reopened_store.unused_paths() == [f"{store.root}/{second_part}"]


def test_stale_writer_cannot_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    first_writer.commit(notes={"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.commit(notes={"by": "second"})
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    monkeypatch.setattr(files, "children", stop)
    for commit_number in range(1, 19):
        store.commit(notes={"number": commit_number})
        assert Store(spark, str(tmp_path)).notes == {"number": commit_number}
