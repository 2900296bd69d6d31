"""Readers for the raw inputs.

Raw inputs come either as header CSV files (the point-of-sale export) or as
Parquet files already typed like a CSV read.  Both are bound to the fixed
schemas of :mod:`salesmart.sources.schemas`.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.schemas import RAW_SCHEMAS


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with a fixed schema, binding fields by position.

    The header line is skipped, not checked.  A field that does not parse as
    its type becomes null and its row stays; a short line is padded with nulls
    and extra fields are dropped.  Empty fields read as null.  Quoted fields may
    hold commas, quotes (doubled) and line breaks.

    A record with a line break can't be told from two records by a task that
    starts in the middle of a file.  So a first pass looks for files in which
    some line has an odd number of quotes.  Only those are read whole, one task
    each; all others are split like any large file.
    """
    lines = spark.read.text(path).where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1)
    broken = sorted(_path(uri) for (uri,) in lines.select(F.input_file_name()).distinct().collect())
    if not broken:
        return _csv(spark, schema).load(path)
    files = {_path(uri) for uri in spark.read.text(path).inputFiles()}
    whole = _csv(spark, schema).option("multiLine", "true").load(broken)
    plain = sorted(files - set(broken))
    return whole.union(_csv(spark, schema).load(plain)) if plain else whole


def _path(uri: str) -> str:
    """A file's path as a reader takes it; Spark lists it with escaped characters."""
    return unquote(uri)


#: How CSV fields are written; the same for files and for single lines.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_LINE = "_line"


def _csv(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    reader = spark.read.format("csv").schema(schema).options(**CSV_FORMAT)
    return reader.options(header="true", enforceSchema="true", mode="PERMISSIVE", nanValue="NaN", columnNameOfCorruptRecord=_LINE)


def lost_fields(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every field of header CSV files that can't be read as its type: (column_name, field_text, line_text) after the line's first field.

    ``read_csv`` gives null for such a field.  An empty field is not lost.  A line
    with two lost fields has two rows, and so has a line that comes twice.
    """
    # Spark keeps the text of a line only where a field of it failed or the number of fields is off.
    failed = read_csv(spark, path, T.StructType([*schema.fields, T.StructField(_LINE, T.StringType())])).where(F.col(_LINE).isNotNull())
    texts = ", ".join(f"`{name}` string" for name in schema.names)
    failed = failed.withColumn("_text", F.from_csv(_LINE, texts, CSV_FORMAT | {"maxCharsPerColumn": "-1"}))
    typed = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    lost = [F.when(F.col(c).isNull() & (F.col(f"_text.{c}") != ""), F.struct(F.lit(c).alias("column_name"), F.col(f"_text.{c}").alias("field_text"))) for c in typed]
    rows = failed.select(schema.names[0], F.inline(F.array_compact(F.array(*lost))), F.col(_LINE).alias("line_text"))
    return rows


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw input ``name`` (products, customers, stores or transactions).

    ``raw_dir`` holds ``<name>.parquet`` or ``<name>.csv``, a file or a folder
    of part files, depending on ``fmt``.
    """
    schema = RAW_SCHEMAS[name]
    path = f"{raw_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        # The schema is given, so Spark needs no job to infer it from the footers.
        return conform(spark.read.schema(schema).parquet(path), schema)
    raise ValueError(f"unsupported raw format: {fmt}")


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of one load, read lazily."""

    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> "RawTables":
        return cls(**{name: read_raw(spark, raw_dir, name, fmt) for name in RAW_SCHEMAS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_SCHEMAS}
