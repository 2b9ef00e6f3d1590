"""A table of Parquet files whose current files are named by a list, so that any change is one step.

``files/`` holds data files that never change, ``versions/`` one numbered list
of file names for each state of the table. A change writes its new files
first and then renames a finished list into place; readers take the highest
number. A run that stops before the rename leaves the table as it was, and
two runs that change it at once can't both rename: the later one fails.

Files that a change replaced are removed if this object wrote them. Those of
earlier runs are left for the owner to remove, as older versions may still be
read: :meth:`SnapshotTable.replaced` names them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE_BYTES = 128 << 20


class TableChanged(RuntimeError):
    """Another run changed the table meanwhile; nothing of this change took effect."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._java = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path("").getFileSystem(self._settings)
        self._own: set[str] = set()

    def _path(self, name: str):
        return self._java.Path(f"{self.path}/{name}" if name else self.path)

    def _names(self, folder: str) -> list[str]:
        if not self._fs.exists(self._path(folder)):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(folder))]

    def version(self) -> int:
        """Number of the current state; 0 before the first change."""
        return max((int(n) for n in self._names("versions") if n.isdigit()), default=0)

    def files(self, version: int | None = None) -> list[str]:
        """Names of a state's data files, below the table's folder."""
        version = self.version() if version is None else version
        if not version:
            return []
        listed = self.spark.read.text(f"{self.path}/versions/{version:012d}", wholetext=True).first()
        return listed[0].split("\n") if listed and listed[0] else []

    def read(self, version: int | None = None) -> DataFrame:
        return self._rows(self.files(version))

    def _rows(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in files]).select(*self.schema.names)

    def _written(self, rows: DataFrame) -> list[str]:
        folder = f"files/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        new = [f"{folder}/{n}" for n in self._names(folder) if n.endswith(".parquet")]
        self._own.update(new)
        return new

    def _commit(self, version: int, files: list[str]) -> None:
        """Make these the files of the version after ``version``."""
        draft = self._path(f"versions/.{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write("\n".join(files).encode())
        out.close()
        # This rename refuses to replace a list that another run put there first.
        options = self.spark.sparkContext._gateway.new_array(self._java.Options.Rename, 0)
        context = self._java.FileContext.getFileContext(self._fs.getUri(), self._settings)
        try:
            context.rename(self._fs.makeQualified(draft), self._fs.makeQualified(self._path(f"versions/{version + 1:012d}")), options)
        except Exception as error:
            self._fs.delete(draft, False)
            raise TableChanged(f"{self.path} was changed by another run") from error

    def _swap(self, version: int, gone: list[str], new: list[str]) -> None:
        self._commit(version, [f for f in self.files(version) if f not in set(gone)] + new)
        for name in self._own.intersection(gone):
            self._fs.delete(self._path(name), False)
        self._own.difference_update(gone)

    def append(self, rows: DataFrame) -> None:
        version = self.version()
        self._swap(version, [], self._written(rows))

    def replace(self, keys: DataFrame | None = None, rows: DataFrame | None = None, where: Column | None = None) -> int:
        """Remove the rows that match ``keys`` (on its columns) or ``where``, and add ``rows``, in one step; returns how many files were replaced.

        Only files that hold such a row are written anew.
        """
        version = self.version()
        files = self.files(version)
        current = self._rows(files)
        match = lambda table, how: table.join(keys, keys.columns, how)
        gone: list[str] = []
        if files and (keys is not None or where is not None):
            named = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in files]).select("*", F.col("_metadata.file_path").alias("_file"))
            hit = named.where(where) if keys is None else match(named, "left_semi")
            found = {"/".join(r[0].rsplit("/", 3)[-3:]) for r in hit.select("_file").distinct().collect()}
            gone = [f for f in files if f in found]
        new = []
        if gone:
            current = self._rows(gone)
            new += self._written(current.where(~F.coalesce(where, F.lit(False))) if keys is None else match(current, "left_anti"))
        if rows is not None:
            new += self._written(rows)
        if gone or new:
            self._swap(version, gone, new)
        return len(gone)

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Rewrite all rows into as few files of about ``file_bytes`` as hold them; returns how many files there are then."""
        version = self.version()
        files = self.files(version)
        size = sum(self._fs.getFileStatus(self._path(f)).getLen() for f in files)
        wanted = max(1, -(-size // file_bytes))
        if len(files) > wanted:
            self._swap(version, files, self._written(self._rows(files).repartition(wanted)))
        return len(self.files())

    def replaced(self) -> list[str]:
        """Data files that the current state doesn't use: of earlier states, or of changes that were stopped."""
        there = [f"files/{folder}/{n}" for folder in self._names("files") for n in self._names(f"files/{folder}") if n.endswith(".parquet")]
        return sorted(set(there) - set(self.files()))
