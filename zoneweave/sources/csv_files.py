"""Read and write CSV with headers, in a spreadsheet-compatible dialect that round-trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import contains, count, count_if, expr, lit, regexp_count
from pyspark.sql.types import StructType

from zoneweave.sources.filesystem import HadoopPath

_DIALECT = {"header": True, "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Keep part files small enough to open in a spreadsheet and to read back in parallel.
    "maxRecordsPerFile": 1_000_000,
    "partitionOverwriteMode": "static",
}
# The fastest compression level is enough for labels that repeat across rows.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    # Unquoted empty fields are always null. A custom null sentinel preserves quoted empty strings.
    "nullValue": "\0null\0",
}


def write_csv(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    gzipped: bool = False,
) -> None:
    """Write a folder of CSV part files, partitioned by the ``partition_by`` columns."""
    options = WRITE_OPTIONS | _GZIP_OPTIONS if gzipped else WRITE_OPTIONS
    frame.write.options(**options).partitionBy(*partition_by).csv(path, mode=mode)


def write_counted_csv(
    frame: DataFrame, path: str, partition_by: Sequence[str], mode: str, gzipped: bool
) -> None:
    """Write with ``write_csv`` and save the observed record count to a sidecar file."""
    observation = Observation()
    write_csv(
        frame.observe(observation, expr("count(*) AS n")),
        path,
        partition_by,
        mode,
        gzipped,
    )
    # The writer skips rows whose only field is null, so single-column output is counted from files.
    if len(frame.columns) - len(partition_by) > 1:
        _record_count_file(frame.sparkSession, path).write_text(
            str(observation.get["n"])
        )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or folder. Without a schema, all columns are strings, so IDs stay intact."""
    reader = spark.read.options(**READ_OPTIONS)
    return reader.csv(path, schema=schema, multiLine=has_multiline_records(spark, path))


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field spans multiple lines.

    Only multiline CSV requires each file to be parsed by a single task. This raw text scan is
    splittable at any file size and is much cheaper than parsing.
    """
    return not spark.read.text(path).filter(_has_unclosed_quote()).isEmpty()


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, relying on its small part files and known line separator."""
    reader = spark.read.options(**READ_OPTIONS)
    return reader.csv(path, schema, multiLine=True, lineSep=WRITE_OPTIONS["lineSep"])


def count_records(spark: SparkSession, path: str, just_written: bool = False) -> int:
    """Count the data records in a folder written by ``write_csv``.

    If ``just_written`` is set, the sidecar count is used when available. Otherwise the data is
    always scanned, since the part files may have changed.
    """
    if just_written and (count_file := _record_count_file(spark, path)).exists():
        return int(count_file.read_text())
    lines = spark.read.text(path)
    num_lines, num_unclosed = lines.agg(
        count("*"), count_if(_has_unclosed_quote())
    ).first()
    # Parsing is much slower than counting lines and is only needed for multiline records.
    return (
        read_written_csv(spark, path).count()
        if num_unclosed
        else num_lines - len(lines.inputFiles())
    )


def _record_count_file(spark: SparkSession, path: str) -> HadoopPath:
    return HadoopPath(spark, f"{path}/_RECORDS")


def _has_unclosed_quote() -> Column:
    quote = lit('"')
    return contains("value", quote) & (regexp_count("value", quote) % 2 == 1)
