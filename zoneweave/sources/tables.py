"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, trim
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from zoneweave.functions.ids import format_numeric_id
from zoneweave.functions.numbers import finite_or_null
from zoneweave.sources.columns import require_columns
from zoneweave.sources.csv_files import READ_OPTIONS, has_multiline_records
from zoneweave.sources.filesystem import HadoopPath

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {**READ_OPTIONS, "enforceSchema": False, "multiLine": True},
}
# Population counts are cast to double, not rounded, unless they are stored as integers.
_POPULATION_COLUMNS = ("pop", "control_pop")


class InputTable:
    """Descriptor that declares a table's schema and reads it when accessed on a ``Tables`` object.

    An ``optional`` column may be absent, in which case only the analyses that use it fail.
    """

    def __init__(self, schema: str, optional: Sequence[str] = ()):
        self.schema = schema
        self.optional = optional

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, tables: Tables | None, owner: type) -> DataFrame | InputTable:
        return self if tables is None else tables.read(self.name)

    def conform(
        self, source_schema: StructType
    ) -> tuple[StructType, dict[str, Column]]:
        """Validate required columns and return the read schema and casts for mismatched types."""
        declared_schema = _parse_schema(self.schema)
        required_columns = [
            name for name in declared_schema.names if name not in self.optional
        ]
        require_columns(source_schema.names, required_columns, self.name)
        read_schema, casts = StructType(), {}
        for field in source_schema:
            source_type = field.dataType
            target_type = (
                declared_schema[field.name].dataType
                if field.name in declared_schema.names
                else source_type
            )
            if field.name in _POPULATION_COLUMNS and isinstance(
                source_type, (FractionalType, StringType)
            ):
                casts[field.name] = finite_or_null(
                    _cast_column(col(field.name), source_type, DoubleType())
                )
            elif source_type != target_type and isinstance(
                source_type, (NumericType, StringType)
            ):
                casts[field.name] = _cast_column(
                    col(field.name), source_type, target_type
                )
            read_schema.add(
                field.name, source_type if field.name in casts else target_type
            )
        return read_schema, casts


class TableMetadata(NamedTuple):
    path: str
    file_format: str
    schema: StructType


class Tables:
    """A folder of inputs, each stored as ``<name>.parquet`` or ``<name>.csv`` (file or folder).

    Required columns are validated on read, so a missing one fails the job before any writes.
    """

    postal_codes = InputTable(
        "postal_code string, fsa string, da_id string, csd_id string, csd_name string, "
        "latitude double, longitude double",
        optional=("postal_code", "csd_id", "csd_name", "latitude", "longitude"),
    )
    postal_changes = InputTable(
        "change_id bigint, postal_code string, change_kind string, fsa string, da_id string, "
        "effective_at timestamp_ntz, received_at timestamp_ntz, remark string",
        optional=("remark",),
    )
    area_index = InputTable(
        "da_id string, residential_instability int, material_deprivation int, dependency int, "
        "ethnic_concentration int, residential_instability_score double, "
        "material_deprivation_score double, dependency_score double, "
        "ethnic_concentration_score double",
        optional=(
            "residential_instability_score",
            "material_deprivation_score",
            "dependency_score",
            "ethnic_concentration_score",
        ),
    )
    area_population = InputTable("da_id string, pop bigint")
    area_baseline = InputTable("da_id string, age_group string, sex string, pop bigint")
    census_values = InputTable(
        "geo_id string, dataset string, geo_level string, vector_code string, obs_value double, "
        "pulled_at timestamp_ntz"
    )
    census_catalog = InputTable(
        "vector_code string, vector_label string, measure_kind string, parent_code string, "
        "sex string, age_from int, age_to int",
        optional=("measure_kind", "parent_code", "sex", "age_from", "age_to"),
    )
    catchment_zones = InputTable("catchment string, fsa string")
    zone_borders = InputTable(
        "border_id bigint, fsa_a string, fsa_b string, border_m bigint"
    )
    source_files = InputTable("file_name string, file_kind string, file_bytes binary")
    region_projections = InputTable(
        "proj_year int, region_name string, age_group string, sex string, pop bigint"
    )
    control_totals = InputTable(
        "region_short string, age_group string, sex string, control_pop bigint"
    )
    region_prefixes = InputTable(
        "id_prefix string, region_short string, region_name string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._has_multiline_records = cache(partial(has_multiline_records, spark))

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        metadata = self.find(name)
        return self._load(
            self.spark.read.options(**self._batch_options(metadata)), name, metadata
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream and conform it to its declared schema."""
        metadata = self.find(name)
        reader = self.spark.readStream.options(**_FORMAT_OPTIONS[metadata.file_format])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain streaming source path must be a directory; a glob also matches a single file.
        pattern = f"{self.folder}/{{{name}.{metadata.file_format}}}"
        return self._load(reader, name, metadata._replace(path=pattern))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its source schema, including any undeclared columns."""
        metadata = self.find(name)
        return self.spark.read.load(*metadata, **self._batch_options(metadata))

    def check(self, names: Iterable[str]) -> None:
        """Raise an error if any named table is missing or lacks a required column."""
        for name in names:
            getattr(Tables, name).conform(self.find(name).schema)

    def fingerprint(self, names: Iterable[str]) -> int:
        """Hash the named tables' file metadata to detect changes without reading file contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.find(name).path for name in names])
        return files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def find(self, name: str) -> TableMetadata:
        """Return a table's path, file format and source schema."""
        for file_format in _FORMAT_OPTIONS:
            path = f"{self.folder}/{name}.{file_format}"
            location = HadoopPath(self.spark, path)
            if location.exists():
                return _load_table_metadata(
                    self.spark, path, file_format, location.modified_at()
                )
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def _batch_options(self, metadata: TableMetadata) -> dict:
        """Return batch read options, keeping CSVs splittable unless they have multiline records."""
        options = _FORMAT_OPTIONS[metadata.file_format]
        if metadata.file_format == "csv":
            return options | {"multiLine": self._has_multiline_records(metadata.path)}
        return options

    @staticmethod
    def _load(
        reader: DataFrameReader | DataStreamReader, name: str, metadata: TableMetadata
    ) -> DataFrame:
        table = getattr(Tables, name)
        read_schema, casts = table.conform(metadata.schema)
        df = reader.load(metadata.path, metadata.file_format, read_schema)
        if casts:
            df = df.withColumns(casts)
        output_columns = [
            column
            for column in _parse_schema(table.schema).names
            if column in read_schema.names
        ]
        return df if output_columns == read_schema.names else df.select(output_columns)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small parameter table inlined in the query plan, so the optimizer knows its size."""
    spark_schema = _parse_schema(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _cast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(source_type, StringType):
        text = nullif(trim(column), lit(""))
        if not isinstance(target_type, IntegralType):
            return text.cast(target_type)
        return coalesce(
            text.try_cast(target_type),
            F.round(finite_or_null(text.cast("double"))).cast(target_type),
        )
    if isinstance(target_type, StringType):
        return format_numeric_id(column)
    if isinstance(target_type, IntegralType):
        return F.round(finite_or_null(column)).cast(target_type)
    return column.cast(target_type)


@lru_cache(maxsize=256)
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


@lru_cache(maxsize=256)
def _load_table_metadata(
    spark: SparkSession, path: str, file_format: str, modified_at: int
) -> TableMetadata:
    """Load table metadata, cached per ``modified_at`` because schema inference runs a Spark job."""
    df = spark.read.load(path, file_format, **_FORMAT_OPTIONS[file_format])
    return TableMetadata(path, file_format, df.schema)
