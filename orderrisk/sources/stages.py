"""Stage tables, result exports and the per-process stage store.

Stages are Parquet tables written with ``overwrite`` so a rerun after a stop leaves the same
table; tables with a ``split`` column are partitioned by it so later reads prune partitions.
Result tables are headered CSV files with a fixed column order.
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orderrisk import __version__
from orderrisk.session import workspace


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Overwrite one stage table; partitioned by ``split`` when the column is present."""
    if partition_by is None:
        partition_by = ["split"] if "split" in df.columns else []
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Independent side tables of one job are submitted as concurrent Spark jobs so that small
# tables do not leave executor slots idle while one of them runs.
WRITE_PARALLELISM = 4


def write_stages(outputs: Mapping[str, Callable[[], DataFrame]], parallelism: int = WRITE_PARALLELISM) -> None:
    """Write each ``path -> build()`` table (unpartitioned) as its own concurrently submitted job."""
    def one(item: tuple[str, Callable[[], DataFrame]]) -> None:
        path, build = item
        write_stage(build(), path, partition_by=[])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, outputs.items()))


def read_stage(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
               required: bool = True, order: Sequence[str] | None = None) -> DataFrame | None:
    """Read a stage table, optionally some columns only; a missing optional table gives ``None``."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if required:
            raise
        return None
    if columns is not None:
        df = df.select(*columns)
    elif order is not None:
        df = df.select(*order)
    return df


def write_result(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Export a small result table as one headered CSV file with a fixed column order."""
    out = df.select(*(columns or df.columns))
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_object(spark: SparkSession, obj: dict, path: str) -> None:
    """Write one JSON document as a single-line text file through Spark's writer."""
    text = json.dumps(obj, sort_keys=True, allow_nan=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json_object(spark: SparkSession, path: str) -> dict:
    """Read back a JSON document written by :func:`write_json_object`."""
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0])


class StageStore:
    """Stage tables of one raw-table folder, whose files are described by ``state``, inside the session workspace.

    ``get(name, build)`` builds a stage once, writes it, and returns the table read back from storage, so later jobs
    share one stored copy and start from a short lineage. In a kept workspace later processes share it too. Stages are
    locked one by one, so independent ones can be built side by side.
    """

    _built: dict[str, dict[str, list[str]]] = {}
    _locks: dict[str, threading.RLock] = {}

    def __init__(self, spark: SparkSession, source_dir: str, state: Iterable[tuple] = ()):
        self.spark = spark
        # Changed files get another folder, so results of older data are never taken for theirs; so do results of
        # another version of the library.
        tag = hashlib.sha1(repr((__version__, source_dir, sorted(state))).encode()).hexdigest()[:10]
        self.root = f"{workspace(spark)}/src-{tag}"
        self._done = StageStore._built.setdefault(self.root, {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def lock(self, name: str) -> threading.RLock:
        return StageStore._locks.setdefault(self.path(name), threading.RLock())

    def _note(self, name: str) -> tuple:
        """File system and path of the note that a complete result carries; Spark's readers skip its name."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name), "_complete")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def complete(self, name: str, columns: Sequence[str] = ()) -> None:
        """Note that a result is stored in full, with its columns in their order."""
        files, path = self._note(name)
        out = files.create(path, True)
        out.writeUTF(json.dumps(list(columns)))
        out.close()
        self._done[name] = list(columns)

    def stored(self, name: str) -> list[str] | None:
        """Columns of a result that this or an earlier process stored in full; None if there is none."""
        if name not in self._done:
            files, path = self._note(name)
            if not files.exists(path):
                return None
            note = files.open(path)
            self._done[name] = json.loads(note.readUTF())
            note.close()
        return self._done[name]

    def put(self, name: str, df: DataFrame, partition_by: Sequence[str] | None = None) -> DataFrame:
        with self.lock(name):
            write_stage(df, self.path(name), partition_by)
            self.complete(name, df.columns)
            return self.spark.read.parquet(self.path(name)).select(*df.columns)

    def get(self, name: str, build: Callable[[], DataFrame],
            partition_by: Sequence[str] | None = None) -> DataFrame:
        with self.lock(name):
            columns = self.stored(name)
            if columns is None:
                return self.put(name, build(), partition_by)
            return self.spark.read.parquet(self.path(name)).select(*columns)

    def read(self, name: str, required: bool = True) -> DataFrame | None:
        """A stored table, also one that an earlier process left in a kept workspace."""
        df = read_stage(self.spark, self.path(name), required=required)
        return df.select(*self._done[name]) if name in self._done else df


def ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to a fixed column order (stage reads put partition columns last)."""
    return df.select(*[F.col(c) for c in columns])
