"""Changes to plain Parquet tables that happen once and as a whole.

A change may add rows to several tables and take files out of them. All its
files are first written to one hidden folder, which a single rename marks as
ready. From then on the change is certain: its files are only moved into
place, one after the other, and whoever finds an unfinished change finishes
it. A change has a label, and a second one with the same label does nothing.

Rows of a partitioned table are brought together by folder before they are
written, so a change leaves one file in each folder it touches. What a write
costs then depends on the folders, not on how many tasks the rows come from.

Files that were taken out stay in the change's folder under `_done` until an
operator removes them. Tables and changes must share a file system in which a
rename is atomic, as in HDFS.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote
from zlib import crc32

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Merged files start with this character. Streams of new files leave them out: their rows were read before.
MERGED = "~"
UNMERGED_FILES = f"[^{MERGED}]*"

# Renames that the driver has under way at the same time.
_AT_ONCE = 16


@dataclass(frozen=True)
class Addition:
    """Rows to add to a table; `merged` ones replace files whose rows streams have read already."""

    rows: DataFrame
    table: str
    partitions: tuple[str, ...] = ()
    merged: bool = False


class _Files:
    """The few file operations needed, on any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._fs = self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, text: str):
        return self._jvm.org.apache.hadoop.fs.Path(text)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self.path(path))

    def make(self, folder: str) -> None:
        self._fs.mkdirs(self.path(folder))

    def children(self, folder: str) -> list[tuple[str, bool]]:
        """Names in a folder, and whether each is a folder; hidden ones are left out."""
        found = self._fs.listStatus(self.path(folder)) if self.exists(folder) else []
        names = [(status.getPath().getName(), status.isDirectory()) for status in found]
        return sorted((name, is_folder) for name, is_folder in names if name[0] not in "_.")

    def move(self, source: str, target: str) -> None:
        """Renames a file or folder into an existing folder; one that is gone has been moved before."""
        if not self._renamed(source, target) and self.exists(source):
            raise OSError(f"could not move {source} to {target}")

    def _renamed(self, source: str, target: str) -> bool:
        try:
            return self._fs.rename(self.path(source), self.path(target))
        except Py4JJavaError:
            # Some file systems answer a missing source with an error.
            if self.exists(source):
                raise
            return False

    def move_all(self, moves: list[tuple[str, str]]) -> None:
        with ThreadPoolExecutor(_AT_ONCE) as pool:
            list(pool.map(lambda move: self.move(*move), moves))

    def move_into(self, folder: str, table: str, mark: str) -> None:
        """Moves all files below `folder` to the same places below `table`, their names led by `mark`.

        Folders that the table lacks move as a whole unless their files need the mark.
        """
        def sort(places: tuple[str, str]) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
            source, target = places
            self.make(target)
            moves, deeper = [], []
            for name, is_folder in self.children(source):
                inside = is_folder and (mark or self.exists(f"{target}/{name}"))
                (deeper if inside else moves).append((f"{source}/{name}", f"{target}/{'' if is_folder else mark}{name}"))
            return moves, deeper

        folders = [(folder, table)]
        while folders:
            with ThreadPoolExecutor(_AT_ONCE) as pool:
                sorted_out = list(pool.map(sort, folders))
            self.move_all([move for moves, _ in sorted_out for move in moves])
            folders = [place for _, deeper in sorted_out for place in deeper]


def _by_folder(added: Addition) -> DataFrame:
    """The rows dealt out so that one task has all of a folder, and neighbouring folders with it.

    The number of tasks is fixed: chosen by size, a few tasks would write
    thousands of small files one after the other.
    """
    if not added.partitions:
        return added.rows
    tasks = int(added.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return added.rows.repartitionByRange(tasks, *added.partitions)


def change_once(spark: SparkSession, home: str, label: str, additions: list[Addition], replaced: DataFrame | None = None) -> bool:
    """Adds rows to tables and takes out the `replaced` files, all of it once; False if the label was used before.

    `home` is the table that keeps the change's folder. `replaced` has one
    column of file paths, as `_metadata.file_path` gives them.
    """
    files = _Files(spark, home)
    ready = f"{home}/_changes/{label}"
    known = files.exists(f"{home}/_done/{label}") or files.exists(ready)
    if not known:
        attempt = f"{home}/_changes/_{uuid.uuid4().hex}"
        for i, added in enumerate(additions):
            _by_folder(added).write.partitionBy(*added.partitions).parquet(f"{attempt}/{i}")
        moves = [(f"{i}\t{added.table}\t{MERGED if added.merged else ''}",) for i, added in enumerate(additions)]
        spark.createDataFrame(moves, "value string").coalesce(1).write.text(f"{attempt}/moves")
        if replaced is not None:
            replaced.write.text(f"{attempt}/replaced")
        files.move(attempt, ready)
    finish_changes(spark, home)
    return not known


def finish_changes(spark: SparkSession, home: str) -> None:
    """Completes the changes that a stopped run left ready in the folder of table `home`."""
    files = _Files(spark, home)
    for label, _ in files.children(f"{home}/_changes"):
        folder = f"{home}/_changes/{label}"
        if files.exists(f"{folder}/replaced"):
            files.make(f"{folder}/old")
            old = [unquote(row.value) for row in spark.read.text(f"{folder}/replaced").collect()]
            files.move_all([(path, f"{folder}/old/{crc32(path.encode())}-{path.rsplit('/', 1)[1]}") for path in old])
        for row in spark.read.text(f"{folder}/moves").collect():
            number, table, mark = row.value.split("\t")
            files.move_into(f"{folder}/{number}", table, mark)
        files.make(f"{home}/_done")
        files.move(folder, f"{home}/_done/{label}")
