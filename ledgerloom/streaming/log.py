"""Deltas that a stream writes batch by batch, and what of them counts.

Each micro-batch writes its parts (``<part>/v=<batch>``) and then one row to the ``commits`` log, so a
batch that is replayed after a failure overwrites its own delta, and only whole deltas are read.
Compaction folds the deltas into folders of their own (``<part>_compact/v=<batch>``); it is a job apart,
so a run writes only what its batches bring.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DeltaLog:
    """Committed deltas under ``root``; ``merges`` says how to fold each part."""

    merges: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, part: str, version: int) -> str:
        return f"{self.root}/{part}/v={version}"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def live(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """(newest compacted version, committed delta versions after it), of those before a batch if given.
        One log row per micro-batch, so this is a short list."""
        log = self._log()
        if log is None:
            return None, []
        if before is not None:
            log = log.where(F.col("version") < before)
        base = log.agg(F.max(F.when(F.col("compacted"), F.col("version")))).first()[0]
        deltas = log.where(~F.col("compacted"))
        if base is not None:
            deltas = deltas.where(F.col("version") > base)
        return base, sorted({r["version"] for r in deltas.select("version").collect()})

    def commit(self, version: int, compacted: bool = False) -> None:
        self.spark.createDataFrame([(version, compacted)], "version bigint, compacted boolean").write.mode(
            "append").parquet(f"{self.root}/commits")

    def write_part(self, part: str, version: int, rows: DataFrame) -> DataFrame:
        """Writes one part of a delta and reads it back."""
        rows.write.mode("overwrite").parquet(self._path(part, version))
        return self.spark.read.schema(rows.schema).parquet(self._path(part, version))

    def read_part(self, part: str, before: int | None = None) -> DataFrame | None:
        """The rows of all live deltas of a part, not folded; None before the first one."""
        base, deltas = self.live(before)
        paths = [self._path(part, v) for v in deltas]
        if base is not None:
            paths.append(self._path(f"{part}_compact", base))
        return self.spark.read.parquet(*paths) if paths else None

    def compact(self) -> None:
        """Fold the live deltas into one compacted version, named after the newest one.

        A failed compaction leaves the deltas it read untouched, and the commit log still
        describes a whole state.
        """
        _, deltas = self.live()
        if deltas:
            for part, merge in self.merges.items():
                merge(self.read_part(part)).write.mode("overwrite").parquet(self._path(f"{part}_compact", deltas[-1]))
            self.commit(deltas[-1], compacted=True)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a glob
    naming just that file in its folder (the source watches folders, not files)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hadoop_path).isFile():
        return path
    return f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"


def run_to_end(spark: SparkSession, path: str, write: Callable[[DataFrame, int], None], checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Streams every file under ``path`` not yet processed through ``write(rows, batch_id)``, then
    stops. Running it again with the same checkpoint resumes."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(stream_path(spark, path)).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
