"""A table with one row per key that grows by batches, without a table format's extra jars.

Rows are kept in parts, each a range of keys. Keys that grow with time keep neighbours together: a batch of new
postings touches the last parts and those of the few it corrects. A batch reads the parts it touches, merges its rows
into them, and writes them to a new folder. Other parts stay as they are.

Which folder holds each part is written in a small version file. Writing the next one is what makes a batch visible,
all at once: readers see the table before or after it, and a stop at any other point changes nothing. A batch that is
applied again starts from the version before it, so it leaves the same table. The file also notes how many keys a part
has, and a stored table keeps that number. Folders that no longer matter are removed
by the run that wrote them; the version before the latest stays readable.

A table can also mark what its latest batch changed. The merge sees both versions of a key anyway, so this costs no
comparison of the table before and after.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.merge import file_system

KEYS_IN_A_PART = 1 << 19  # the fewer, the fewer rows a batch writes again besides its own
UNNOTED_KEYS_IN_A_PART = 1 << 22  # of stored tables whose versions do not tell
SLICES_OF_A_PART = 4  # what one task merges at least
_PART, _SLICE = "_part", "_slice"
CHANGE = "_change"  # 1: the batch that wrote the part brought this row, -1: that batch replaced it, 0: it stayed


def first_of_key(df: DataFrame, key: str, order: list[Column], within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the first in ``order``.

    ``within`` names columns that follow from the key. Rows already dealt out by them stay where they are.
    """
    ranked = df.withColumn("_place", F.row_number().over(Window.partitionBy(*within, key).orderBy(*order)))
    return ranked.where("_place = 1").drop("_place")


class KeyedTable:
    """The table at ``path``: of the rows with one ``key``, it keeps the first in ``order``.

    With ``track_changes``, :meth:`changes` tells what the latest batch brought and replaced.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: list[Column],
                 keys_in_a_part: int = KEYS_IN_A_PART, track_changes: bool = False):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order, self.width, self.track_changes = key, order, keys_in_a_part, track_changes
        self._own: list[str] = []  # folders that this object wrote and has not removed

    def _versions(self) -> list[str]:
        fs, folder = file_system(self.spark, f"{self.path}/versions")
        if not fs.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().endswith(".json"))

    def _parts(self, before: int | str | None = None) -> dict[str, str]:
        """The folder of each part: now, or before the latest batch if that is ``before``."""
        for name in reversed(self._versions()):
            fs, file = file_system(self.spark, f"{self.path}/versions/{name}")
            stream = fs.open(file)
            version = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            self.width = version.get("keys_in_a_part", UNNOTED_KEYS_IN_A_PART)
            if before is None or version["batch"] != str(before):
                return version["parts"]
        return {}

    def _files(self, parts: dict[str, str], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(
            f"{self.path}/{folder}/{_PART}={part}" for part, folder in parts.items()))

    def _read(self, parts: dict[str, str]) -> DataFrame:
        if not self.track_changes:
            return self._files(parts, self.schema)
        return self._files(parts, self._marked_schema()).where(~F.col(CHANGE).eqNullSafe(-1)).drop(CHANGE)

    def _marked_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(CHANGE, T.IntegerType())])

    def read(self) -> DataFrame:
        """The table's rows, one per key."""
        return self._read(self._parts())

    def stored_before(self, batch: int | str) -> DataFrame:
        """The whole table as it was before ``batch``, if that is the latest batch, or else as it is."""
        return self._read(self._parts(before=batch))

    def changes(self, batch: int | str) -> DataFrame:
        """What ``batch``, the latest, changed: rows it brought with 1 in ``CHANGE``, rows it replaced with -1."""
        before = self._parts(before=batch)
        written = {part: folder for part, folder in self._parts().items() if before.get(part) != folder}
        return self._files(written, self._marked_schema()).where(F.col(CHANGE) != 0)

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_PART, F.coalesce(F.floor(F.col(self.key) / self.width), F.lit(-1)))

    def touched(self, rows: DataFrame, batch: int | str) -> DataFrame:
        """What was stored before ``batch`` in the parts that ``rows`` belong to."""
        return self._matching(rows, self._parts(before=batch))

    def _matching(self, rows: DataFrame, parts: dict[str, str]) -> DataFrame:
        if not parts:
            return self._read(parts)
        keys = {str(r[0]) for r in self._with_part(rows.select(self.key)).select(_PART).distinct().collect()}
        return self._read({part: folder for part, folder in parts.items() if part in keys})

    def _merged(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        rows = rows.select(*self.schema.names)
        if self.track_changes:
            stored, rows = stored.withColumn("_stored", F.lit(True)), rows.withColumn("_stored", F.lit(False))
        both = self._with_part(stored.unionByName(rows))
        dealt = both.withColumn(_SLICE, F.floor(F.col(self.key) / (self.width / SLICES_OF_A_PART))).repartition(_PART, _SLICE)
        if not self.track_changes:
            return first_of_key(dealt, self.key, self.order, (_PART, _SLICE)).drop(_SLICE)
        # A stored row goes before arrivals that are equal in order: they change nothing.
        places = Window.partitionBy(_PART, _SLICE, self.key).orderBy(*self.order, F.col("_stored").desc())
        first = F.col("_place") == 1
        return (dealt.withColumn("_place", F.row_number().over(places)).where(first | F.col("_stored"))
                .withColumn(CHANGE, F.when(~first, -1).when(F.col("_stored"), 0).otherwise(1))
                .drop(_SLICE, "_place", "_stored"))

    def merge(self, rows: DataFrame, batch: int | str) -> None:
        """Merge a batch into the table. Batches come one after the other; only the latest may come again.

        Rows are dealt out once, by slices of a part. The same tasks find each key's first row and write it, and a part
        is not left to a single task.
        """
        before = self._parts(before=batch)
        stored = self._matching(rows, before)
        folder = f"data-{uuid.uuid4().hex}"
        self._merged(stored, rows).write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        self._own.append(folder)
        fs, root = file_system(self.spark, f"{self.path}/{folder}")
        written = {name.split("=")[1]: folder for name in (s.getPath().getName() for s in fs.listStatus(root)) if "=" in name}
        self._publish(before | written, batch)
        self._clean({*before.values(), folder})

    def _publish(self, parts: dict[str, str], batch: int | str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        latest = self._versions()[-1:] or ["-1.json"]
        fs, target = file_system(self.spark, f"{self.path}/versions/{int(latest[0][:-5]) + 1:012d}.json")
        draft = path(f"{self.path}/versions/{uuid.uuid4().hex}.tmp")
        out = fs.create(draft)
        out.write(bytearray(json.dumps({"batch": str(batch), "parts": parts, "keys_in_a_part": self.width}).encode()))
        out.close()
        if not fs.rename(draft, target):
            raise RuntimeError(f"another run changed {self.path} at the same time")

    def _clean(self, needed: set[str]) -> None:
        for folder in [f for f in self._own if f not in needed]:
            fs, target = file_system(self.spark, f"{self.path}/{folder}")
            fs.delete(target, True)
            self._own.remove(folder)
