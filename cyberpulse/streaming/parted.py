"""A table that numbered micro-batches add to and correct in part.

The table is split into *parts*, such as days or buckets of keys.  What batch ``N``
writes for a part is one *segment*, the folder ``rows/batch_id=N/part=P``.  A short
list in ``lists/batch_id=N``, written last, names the segments in force after the
batch.  A batch that repeats after a failure starts from the list before it and
writes its own folders anew, so nothing is lost or stored twice, and readers never
see half a batch.

A batch costs what it changes: the other parts stay where they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Segment = tuple[str, int]       # part, batch that wrote it


def bucket(keys: Iterable[str], buckets: int) -> Column:
    """The part of a key in a table of ``buckets`` parts.  Equal keys share one."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")


class PartedTable:
    """The table below ``folder`` with the columns ``schema`` (DDL) besides ``part``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.written: set[Segment] = set()      # by this object
        self.stale: tuple[int, list[Segment]] = -1, []

    def _children(self, path: str, prefix: str) -> list[str]:
        """What follows ``prefix`` in the names in ``path`` that start with it."""
        context = self.spark.sparkContext
        root = context._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(context._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def batches(self) -> list[int]:
        """The batches whose changes are complete, in order."""
        lists = f"{self.folder}/lists"
        return [b for b in sorted(map(int, self._children(lists, "batch_id="))) if self._children(f"{lists}/batch_id={b}", "_SUCCESS")]

    def segments(self, before: int | None = None) -> list[Segment]:
        """The segments in force, or those in force before a batch: some for each part."""
        done = [b for b in self.batches() if before is None or b < before]
        if not done:
            return []
        listed = self.spark.read.schema("part string, batch_id long").parquet(f"{self.folder}/lists/batch_id={done[-1]}")
        return [(r.part, r.batch_id) for r in listed.select("part", "batch_id").collect()]

    def read(self, segments: Iterable[Segment] | None = None) -> DataFrame:
        """The rows of the given segments, or of all in force, with their ``part`` and
        the ``batch_id`` that wrote them."""
        segments = self.segments() if segments is None else list(segments)
        schema = f"{self.schema}, batch_id long, part string"
        if not segments:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.folder}/rows/batch_id={batch}/part={part}" for part, batch in segments]
        return self.spark.read.schema(schema).option("basePath", f"{self.folder}/rows").parquet(*paths)

    def write(self, batch_id: int, rows: DataFrame, replaced: Iterable[Segment] = ()) -> None:
        """Add ``rows``, which have a ``part``, in place of the ``replaced`` segments."""
        if max(self.batches(), default=batch_id) > batch_id:
            raise ValueError(f"{self.folder} holds later batches than {batch_id}: go on with the checkpoint that wrote it")
        path, gone = f"{self.folder}/rows/batch_id={batch_id}", set(replaced)
        rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
        kept = [s for s in self.segments(before=batch_id) if s not in gone]
        added = [(part, batch_id) for part in self._children(path, "part=")]
        (self.spark.createDataFrame(kept + added, "part string, written long").withColumnRenamed("written", "batch_id")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/lists/batch_id={batch_id}"))
        self._remove_stale(batch_id)
        self.written.update(added)
        self.stale = batch_id, [s for s in gone if s in self.written]

    def _remove_stale(self, batch_id: int) -> None:
        """Remove what this object wrote and an earlier batch replaced.  The batch that
        runs may repeat, the one before it is done."""
        replaced_by, segments = self.stale
        if replaced_by < batch_id:
            context = self.spark.sparkContext
            for part, written in segments:
                old = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/rows/batch_id={written}/part={part}")
                old.getFileSystem(context._jsc.hadoopConfiguration()).delete(old, True)

    def append(self, batch_id: int, rows: DataFrame, replaced: Iterable[Segment] = (), most: int = 24) -> None:
        """Like :meth:`write`, but first merge the parts that already have ``most``
        segments, so that readers never open many small ones."""
        gone = set(replaced)
        left = [s for s in self.segments(before=batch_id) if s not in gone]
        full = {part for part, n in Counter(part for part, _ in left).items() if n >= most}
        merged = [s for s in left if s[0] in full]
        if merged:
            rows = rows.unionByName(self.read(merged).drop("batch_id"))
        self.write(batch_id, rows, gone | set(merged))

    def merge(self, batch_id: int, changes: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Combine ``changes`` with the stored rows of the parts that they touch.

        ``combine`` gets both together and returns what the parts hold from now on.
        Returns those rows; the other parts are neither read nor written.
        """
        touched = {r.part for r in changes.select("part").distinct().collect()}    # as many as parts at most
        old = [s for s in self.segments(before=batch_id) if s[0] in touched]
        self.write(batch_id, combine(changes.unionByName(self.read(old).drop("batch_id"))), old)
        return self.read([(part, batch_id) for part in self._children(f"{self.folder}/rows/batch_id={batch_id}", "part=")])
