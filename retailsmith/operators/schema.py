"""Holding a layer to its declared schema before writing.

Compatible changes pass: new columns are appended (they read NULL in older
data); a column arriving in a narrower type is cast up to the declared one,
and a declared type may widen losslessly (int -> bigint, float -> double, a
decimal to one with more digits on both sides).  A declared column that is
missing, or whose type changes otherwise, is refused before anything is
written.

Every stored table is held to the schema it was last written with.  Schemas are
kept beside the data as numbered versions (``SchemaLog``), one for each
compatible change.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailsmith.sources.tables import child_names


class SchemaViolation(ValueError):
    pass


def _widens(old: T.DataType, new: T.DataType) -> bool:
    if old.simpleString() == new.simpleString():
        return True
    integral = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if old in integral and new in integral:
        return integral.index(new) >= integral.index(old)
    if isinstance(old, T.FloatType) and isinstance(new, T.DoubleType):
        return True
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        return new.scale >= old.scale and (new.precision - new.scale) >= (old.precision - old.scale)
    return False


def enforce_schema(df: DataFrame, declared: T.StructType, may_lack: bool = False) -> DataFrame:
    """Return ``df`` shaped as the declared schema plus any new columns, or raise.

    With ``may_lack``, missing columns are left out instead: in a table of batches they read NULL.
    """
    actual = {f.name: f for f in df.schema.fields}
    if may_lack:
        declared = T.StructType([f for f in declared.fields if f.name in actual])
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"column {f.name} was dropped")
        elif not (_widens(actual[f.name].dataType, f.dataType) or _widens(f.dataType, actual[f.name].dataType)):
            problems.append(f"column {f.name} changed type {f.dataType.simpleString()} -> "
                            f"{actual[f.name].dataType.simpleString()}")
    if problems:
        raise SchemaViolation("; ".join(problems))
    names = {f.name for f in declared.fields}
    added = [actual[n] for n in df.columns if n not in names]
    def kept(f: T.StructField) -> T.DataType:
        incoming = actual[f.name].dataType
        return f.dataType if _widens(incoming, f.dataType) else incoming

    target = T.StructType([T.StructField(f.name, kept(f), True) for f in declared.fields]
                          + [T.StructField(f.name, f.dataType, True) for f in added])
    return df.to(target)


class SchemaLog:
    """The schema versions of a stored table, as ``<folder>/<number>.json``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        return sorted(int(n[:-len(".json")]) for n in child_names(self.spark, self.folder) if n.endswith(".json"))

    def latest(self) -> T.StructType | None:
        if not (versions := self.versions()):
            return None
        fs, path = self._file(f"{versions[-1]}.json")
        stream = fs.open(path)
        try:
            return T.StructType.fromJson(json.loads(
                self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def held(self, df: DataFrame, may_lack: bool = False) -> DataFrame:
        """``df`` shaped as the newest version; raises where it is not compatible."""
        declared = self.latest()
        if declared is None or declared.simpleString() == df.schema.simpleString():
            return df
        return enforce_schema(df, declared, may_lack)

    def record(self, schema: T.StructType) -> None:
        """Add a version if the schema adds or widens columns; columns it lacks stay."""
        while (version := self._next(schema)) is not None:
            # Written aside and then renamed, so that a version appears whole. Of two writers at the same
            # time one comes second, and looks again at what there is.
            fs, path = self._file(f"{max(self.versions(), default=0) + 1}.json")
            aside = self._file(f"_{uuid.uuid4().hex[:12]}")[1]
            stream = fs.create(aside, False)
            stream.write(bytearray(version.json().encode()))
            stream.close()
            if fs.rename(aside, path):
                return
            fs.delete(aside, False)

    def _next(self, schema: T.StructType) -> T.StructType | None:
        """The newest version together with ``schema``; None if that changes nothing."""
        latest = self.latest()
        if latest is None:
            return schema
        new, old = ({f.name: f for f in s.fields} for s in (schema, latest))
        both = T.StructType([new.get(name, f) for name, f in old.items()] + [f for name, f in new.items() if name not in old])
        return None if both.simpleString() == latest.simpleString() else both
