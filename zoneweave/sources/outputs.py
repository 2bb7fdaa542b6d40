"""Publish job results to an output folder."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zoneweave.scaling.staging import run_concurrently
from zoneweave.sources.csv_files import (
    count_records,
    read_written_csv,
    write_counted_csv,
    write_csv,
)
from zoneweave.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)


class Output(NamedTuple):
    """A DataFrame and its write options. ``gzipped`` writes CSV part files as ``.csv.gz``."""

    rows: DataFrame
    file_format: str = "csv"
    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    gzipped: bool = False


class OutputFolder:
    """A folder of named outputs, each stored in its own subfolder.

    Published names are tracked so that publishing overwrites an earlier output of the same name,
    but never unrelated data at the target path.

    With a ``run_id``, each output gets a completion marker once fully written and is skipped on
    reruns with the same ID. CSV records are also counted during the write.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark = spark
        self.folder = str(folder)
        self.run_id = run_id

    def path(self, name: str) -> str:
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name a subfolder.")
        return f"{self.folder}/{name}"

    def publish(self, outputs: Mapping[str, Output]) -> None:
        """Write independent outputs concurrently."""
        run_concurrently(
            self.spark, [partial(self._write, *item) for item in outputs.items()]
        )

    def export(self, name: str, output: Output) -> DataFrame:
        """Publish one output and read it back."""
        self._write(name, output)
        return self.read(name, output.rows.schema, output.file_format)

    def has_finished(self, names: Iterable[str]) -> bool:
        """Return whether all named outputs have a completion marker for this run."""
        return self.run_id is not None and all(
            self._marker(name).exists() for name in names
        )

    def read(
        self, name: str, schema: StructType | str, file_format: str = "csv"
    ) -> DataFrame:
        """Read a published output with its columns in ``schema`` order."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if file_format == "csv":
            df = read_written_csv(self.spark, self.path(name), read_schema)
        else:
            df = self.spark.read.load(self.path(name), file_format, read_schema)
        return df if df.columns == read_schema.names else df.select(read_schema.names)

    def count_rows(self, name: str, just_written: bool = False) -> int:
        """Count the data records in a published CSV output. See ``count_records``."""
        return count_records(self.spark, self.path(name), just_written)

    def _write(self, name: str, output: Output) -> None:
        if self.has_finished([name]):
            log.info("Keeping %s, which is already finished", self.path(name))
            return
        self._claim(name)
        df = output.rows.orderBy(*output.order_by) if output.order_by else output.rows
        if output.file_format == "csv":
            write_fn = write_csv if self.run_id is None else write_counted_csv
            write_fn(
                df, self.path(name), output.partition_by, "overwrite", output.gzipped
            )
        else:
            df.write.option("partitionOverwriteMode", "static").save(
                self.path(name),
                output.file_format,
                "overwrite",
                list(output.partition_by),
            )
        if self.run_id is not None:
            self._marker(name).touch()
        log.info("Wrote %s", self.path(name))

    def _claim(self, name: str) -> None:
        path = self.path(name)
        ownership_marker = HadoopPath(
            self.spark, f"{self.folder}/_published/{name.replace('/', '.')}"
        )
        if not ownership_marker.exists():
            if HadoopPath(self.spark, path).exists():
                raise FileExistsError(
                    f"{path} is in the way and is not an earlier output."
                )
            ownership_marker.touch()

    def _marker(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path(name)}/_FINISHED_{self.run_id}")
