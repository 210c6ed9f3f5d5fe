"""Keyed tables kept as appended changes and merged when they are read.

Batch ``n`` appends its own rows below ``changes/batch=n``, once: a replayed batch finds its folder
complete and writes nothing. After every ``compact_after`` batches the merged table is written below
``base/batch=n``, parted into buckets by the hash of the key, so that a reader that asks for some
keys reads their buckets and the few batches since. Nothing is deleted or rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.sinks.versioned import VERSION_WIDTH, _fs, committed_attempt, write_once

COMPACT_AFTER = 32
BUCKET_ROWS = 1_000_000
_BUCKET = "_bucket"


class ChangeLog:
    """A keyed table below ``root``. ``merge`` reduces appended rows to the table's current ones.

    Merging must give the same rows whether or not its input was partly merged before.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str],
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 compact_after: int = COMPACT_AFTER):
        self.spark, self.root, self.keys = spark, root.rstrip("/"), keys
        self.merge, self.compact_after = merge, compact_after
        self._schema: StructType | None = None

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.root}/{kind}/batch={batch:0{VERSION_WIDTH}d}"

    def append(self, batch: int, rows: DataFrame) -> str:
        """Add the rows of a batch, unless it was added before; returns their folder."""
        path = write_once(rows, self._folder("changes", batch))
        if (batch + 1) % self.compact_after == 0:
            self._compact(batch + 1)
        return path

    def _bucket_of(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _compact(self, before: int) -> None:
        folder = self._folder("base", before)
        if committed_attempt(self.spark, folder):
            return
        merged = self.read(before)
        if merged is not None:
            buckets = merged.count() // BUCKET_ROWS + 1
            write_once(merged.withColumn("_buckets", F.lit(buckets))
                       .withColumn(_BUCKET, self._bucket_of(buckets)).repartition(buckets, _BUCKET),
                       folder, partition_by=("_buckets", _BUCKET))

    def _base(self, before: int, keys: DataFrame | None) -> tuple[int, DataFrame | None]:
        """The latest merged table of batches below ``before``, and the first batch not in it."""
        first = before // self.compact_after * self.compact_after
        while first > 0:
            path = committed_attempt(self.spark, self._folder("base", first))
            if path:
                rows = self.spark.read.parquet(path)
                if keys is not None:
                    fs, p, _ = _fs(self.spark, path)
                    buckets = max(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(p)
                                  if s.isDirectory())
                    # At most one number for each bucket of the table.
                    some = [r[0] for r in keys.select(self._bucket_of(buckets)).distinct().collect()]
                    rows = rows.where(F.col(_BUCKET).isin(some))
                return first, rows.drop("_buckets", _BUCKET)
            first -= self.compact_after
        return 0, None

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The table after all batches below ``before`` (default: all); None if there are none.

        With ``keys``, a frame of key columns, only their rows.
        """
        if before is None:
            before = self.next_batch()
        first, base = self._base(before, keys)
        paths = [path for n in range(first, before)
                 if (path := committed_attempt(self.spark, self._folder("changes", n)))]
        parts = [] if base is None else [base]
        if paths:
            # All batches have the same columns, which need to be looked up only once.
            reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
            parts.append(reader.parquet(*paths))
            self._schema = parts[-1].schema
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self.merge(rows if keys is None else rows.join(keys.distinct(), self.keys, "left_semi"))

    def next_batch(self) -> int:
        """The first number above those of all batches begun so far."""
        fs, p, _ = _fs(self.spark, f"{self.root}/changes")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return max((int(n[6:]) + 1 for n in names if n.startswith("batch=")), default=0)


def latest_by(keys: list[str], order: Callable[[], Column]) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps, for each key, the row that is last by ``order``."""
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order()).alias("_r"))
                .select(*keys, "_r.*").select(*rows.columns))
    return merge
