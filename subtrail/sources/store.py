"""Parquet tables with atomic multi-table commits.

A job first *stages* new Parquet directories, called parts, which are invisible to readers. It then
*commits* a small numbered JSON manifest that lists the parts of every table. Readers use the latest
manifest, so changes are atomic no matter where a job fails. Committing never moves data, so it
also works on object stores. A store supports only one writer at a time.
"""

import bisect
import json
from collections import deque
from collections.abc import Mapping, Sequence, Set
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from subtrail.sources import files
from subtrail.sources.files import STRICT

_COMMITS = "_commits"
_DATA = "_data"

Parts = Mapping[str, Sequence[str]]


class Store:
    """A snapshot of the tables under ``root``, taken on opening and advanced by its own commits.

    ``notes`` holds small metadata values that must be committed atomically with the tables, such
    as which batches they already contain.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        manifest = {"commit_no": 0, "tables": {}, "notes": {}}
        if latest_commit_no := self._newest_commit():
            manifest = json.loads(
                files.read_text(spark, self._commit_path(latest_commit_no))
            )
        elif files.children(spark, self.root):
            raise FileExistsError(f"{root} already holds other data")
        self.commit_no: int = manifest["commit_no"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables: dict[str, list[str]] = manifest["tables"]

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store. Raise ``FileNotFoundError`` if it has no commits."""
        store = cls(spark, root)
        if not store.commit_no:
            raise FileNotFoundError(f"no table has been stored at {root}")
        return store

    def parts(self, table: str) -> list[str]:
        """Return a table's parts, oldest first, as paths relative to the root."""
        return list(self._tables.get(table, ()))

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table with the given schema. The result is empty if it has no committed parts."""
        return self.read_parts(self.parts(table), schema)

    def read_parts(self, parts: Sequence[str], schema: str) -> DataFrame:
        """Read the given parts, whether staged or committed."""
        if not parts:
            # limit(0) tells Catalyst the DataFrame is empty, so joins with it are optimized away.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(
            **STRICT, recursiveFileLookup=True
        )
        return reader.parquet(*(f"{self.root}/{part}" for part in parts))

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new part that stays invisible to readers until it is committed."""
        path = files.new_owned_path(f"{self.root}/{_DATA}", "part")
        df.write.partitionBy(*partition_by).parquet(path)
        return path.removeprefix(f"{self.root}/")

    def commit(
        self,
        *,
        append: Parts | None = None,
        replace: Parts | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically append parts to some tables, overwrite others and update ``notes``.

        Raises ``FileExistsError`` if another job has committed since this store was opened.
        """
        tables = self._tables | {
            name: list(parts) for name, parts in (replace or {}).items()
        }
        for name, parts in (append or {}).items():
            tables[name] = [*tables.get(name, ()), *parts]
        commit_no = self.commit_no + 1
        notes = self.notes | dict(notes or {})
        manifest = json.dumps(
            {"commit_no": commit_no, "tables": tables, "notes": notes}, indent=1
        )
        files.write_text(self.spark, self._commit_path(commit_no), manifest)
        self.commit_no, self._tables, self.notes = commit_no, tables, notes

    def staged_folders(self) -> set[str]:
        """Return the paths written by ``stage`` that a table still references, fully or partly."""
        referenced = (
            part.split("/")[1] for parts in self._tables.values() for part in parts
        )
        return {f"{self.root}/{_DATA}/{name}" for name in referenced}

    def unused_paths(self) -> list[str]:
        """Return the paths no table references: replaced parts and orphans from failed jobs."""
        referenced = {part for parts in self._tables.values() for part in parts}
        return [
            f"{self.root}/{path}"
            for path in self.without(self.subparts(_DATA), referenced)
        ]

    def subparts(self, part: str) -> list[str]:
        """List a part's directories and files, each of which can be committed as its own part."""
        return [
            f"{part}/{name}"
            for name in files.children(self.spark, f"{self.root}/{part}")
        ]

    def without(self, parts: Sequence[str], excluded: Set[str]) -> list[str]:
        """Return the minimal list of parts covering ``parts`` minus the ``excluded`` subparts."""
        ancestors = {
            ancestor for path in excluded for ancestor in files.get_ancestor_paths(path)
        }
        retained_parts, queue = [], deque(parts)
        while queue:
            part = queue.popleft()
            if part in ancestors:
                queue.extend(self.subparts(part))
            elif part not in excluded:
                retained_parts.append(part)
        return retained_parts

    def _commit_path(self, commit_no: int) -> str:
        return f"{self.root}/{_COMMITS}/{commit_no:012d}.json"

    def _newest_commit(self) -> int:
        """Find the latest commit number by exponential search, relying on gapless numbering."""

        def is_missing(commit_no: int) -> bool:
            return not files.exists(self.spark, self._commit_path(commit_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def scanned_folder() -> Column:
    """Return each row's source directory in a store scan, as a path relative to the root."""
    return regexp_extract("_metadata.file_path", f"^.*/({_DATA}/.*)/", 1)
