"""Path operations on the file system that Spark is configured for.

This is the only module that deletes files, and it only deletes paths it generated in this run.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_collections import JavaArray, JavaList, JavaSet
from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

HIDDEN_PREFIXES = ("_", ".")

# Reader options that fail on corrupt or missing files, regardless of the session config.
STRICT = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# By default a file stream skips files modified more than a week before its latest file.
ANY_AGE = {"maxFileAge": "36500d"}

_ITERATORS = "commons.collections4.IteratorUtils"

_own_paths: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_parent_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory. The root is its own parent."""
    fs, hadoop_path = _resolve(spark, path)
    qualified = fs.makeQualified(hadoop_path)
    return (qualified.getParent() or qualified).toString()


def get_ancestor_paths(path: str) -> list[str]:
    """Return every prefix of the path that ends just before a slash."""
    return [path[:index] for index, char in enumerate(path) if char == "/"]


def uri_location(spark: SparkSession, path: str) -> str:
    """The authority and path of a location, escaped as in Spark's ``_metadata.file_path``."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (uri.getRawAuthority() or "") + uri.getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_scanned_uris(scan_df: DataFrame) -> DataFrame:
    """Return the URI-encoded ``path`` of each input file of a scan. The list stays in the JVM."""
    return _to_paths_df(scan_df.sparkSession, scan_df._jdf.inputFiles())


def get_scanned_bytes(scan_df: DataFrame) -> int:
    """Return the total input size of a plain scan, using Spark's existing file listing."""
    return int(str(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_in_progress_files(
    scan_df: DataFrame, inputs: Sequence[str], recursive: bool
) -> DataFrame:
    """Return the ``path`` of each input file that Spark skips because it is still being copied.

    Directories are traversed breadth-first, and all listings stay in the JVM.
    """
    spark = scan_df.sparkSession
    to_paths = _get_apache_class(spark, "hadoop.util.StringUtils").stringToPath
    scanned_paths = _to_java_set(spark, to_paths(scan_df._jdf.inputFiles()))
    visible_filter = _get_apache_class(spark, "hadoop.fs.GlobFilter")("[!_.]*")

    def get_unscanned_paths(statuses: JavaArray) -> JavaSet:
        paths = _to_java_set(
            spark, _get_apache_class(spark, "hadoop.fs.FileUtil").stat2Paths(statuses)
        )
        paths.removeAll(scanned_paths)
        return paths

    current_level = getattr(spark._jvm, "java.util.HashSet")()
    for path in inputs:
        fs, hadoop_path = _resolve(spark, path)
        current_level.addAll(get_unscanned_paths(fs.globStatus(hadoop_path)))
    # Listing a file returns the file itself, so the set converges once no directories remain.
    while True:
        parents = _get_apache_class(spark, _ITERATORS).toArray(
            current_level.iterator(), hadoop_path.getClass()
        )
        next_level = get_unscanned_paths(fs.listStatus(parents, visible_filter))
        if next_level.equals(current_level) or not recursive:
            names = _get_apache_class(spark, "commons.lang3.ArrayUtils").toStringArray(
                next_level.toArray()
            )
            return _to_paths_df(spark, names).filter(r"path RLIKE r'\._COPYING_(/|\z)'")
        current_level = next_level


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file, which must not already exist."""
    with new_output(spark, path) as staging_path:
        fs, hadoop_path = _resolve(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and rename it to ``path`` on success.

    If ``path`` already exists, raise an error and leave it untouched. A failed write does not
    create ``path``, so any output that exists is complete.
    """
    require_absent(spark, path)
    staging_path = new_owned_path(get_parent_path(spark, path), "_draft")
    try:
        yield staging_path
        move(spark, staging_path, path)
    finally:
        remove_own(spark, staging_path)


def new_owned_path(parent: str, prefix: str) -> str:
    """Generate a unique path under ``parent`` and register it as owned by this run."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _own_paths.add(path)
    return path


def is_owned_path(path: str) -> bool:
    """Return whether ``new_owned_path`` generated this path or an ancestor in this run."""
    return ".." not in path.split("/") and not _own_paths.isdisjoint(
        [path, *get_ancestor_paths(path)]
    )


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a path owned by this run. Raise ``PermissionError`` for any other path."""
    if not is_owned_path(path):
        raise PermissionError(f"{path} was not made by this run")
    fs, hadoop_path = _resolve(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"cannot remove {path}")
    _own_paths.discard(path)


def remove_owned_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given paths that this run owns, and return the rest."""
    unowned_paths = []
    for path in paths:
        if is_owned_path(path):
            remove_own(spark, path)
        else:
            unowned_paths.append(path)
    return unowned_paths


def _get_apache_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.{name}")


def _to_java_list(spark: SparkSession, array: JavaArray) -> JavaList:
    iterator_utils = _get_apache_class(spark, _ITERATORS)
    return iterator_utils.toList(iterator_utils.getIterator(array))


def _to_java_set(spark: SparkSession, array: JavaArray) -> JavaSet:
    return getattr(spark._jvm, "java.util.HashSet")(_to_java_list(spark, array))


def _to_paths_df(spark: SparkSession, names: JavaArray) -> DataFrame:
    string_encoder = _get_apache_class(spark, "spark.sql.Encoders").STRING()
    dataset = spark._jsparkSession.createDataset(
        _to_java_list(spark, names), string_encoder
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _get_apache_class(spark, "hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
