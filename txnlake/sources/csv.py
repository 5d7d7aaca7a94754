"""Readers for transaction CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, from_csv, when
from pyspark.sql.types import DoubleType, IntegerType, StructField

from txnlake.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from txnlake.schema import RAW_SCHEMA
from txnlake.sources.files import require_path

HEADER_PREFIX = "step,type,"

_CORRUPT_RECORD_COLUMN = "unparsed"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_NUMBER_PATTERNS = {IntegerType(): INTEGER_PATTERN, DoubleType(): DECIMAL_PATTERN}


@dataclass(frozen=True)
class CsvReadResult:
    """Valid rows and malformed lines. Each non-empty, non-header line is in exactly one."""

    rows: DataFrame
    malformed: DataFrame


def read_transactions_csv(spark: SparkSession, path: str) -> CsvReadResult:
    """Read all CSV files under ``path`` into typed rows, returning malformed lines separately.

    A line is valid when it has exactly the eleven raw fields and its numeric fields parse. An empty
    field is null, quoted or not. Headers are detected by content rather than position, so split
    or concatenated files are supported.
    """
    require_path(spark, path, "CSV sample")
    line = col("line_text")
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .text(path)
        .select(
            col("_metadata.file_path").alias("csv_file"),
            col("value").alias("line_text"),
        )
        .where((line != "") & ~line.startswith(HEADER_PREFIX))
    )
    # The regex rejects values that Spark's parser would accept: ``1d``, ``NaN``, stray quotes.
    parsed = from_csv(
        line, f"{RAW_SCHEMA.toDDL()}, {_CORRUPT_RECORD_COLUMN} STRING", _CSV_OPTIONS
    )
    record = when(line.rlike(_build_record_pattern()), parsed)
    # The explode generator blocks predicate pushdown, so each line is parsed only once.
    records_df = lines_df.withColumn("record", explode(array(record)))
    is_valid = (
        col("record").isNotNull() & col("record")[_CORRUPT_RECORD_COLUMN].isNull()
    )
    return CsvReadResult(
        rows=records_df.where(is_valid).select("record.*").drop(_CORRUPT_RECORD_COLUMN),
        malformed=records_df.where(~is_valid).drop("record"),
    )


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with arbitrary columns, using header names and schema inference.

    A column with any unparseable value is inferred as a string and cast later in Silver.
    """
    require_path(spark, path, "CSV delivery")
    reader = spark.read.option("recursiveFileLookup", True)
    return reader.csv(
        path, header=True, inferSchema=True, escape='"', enforceSchema=False
    )


def _build_record_pattern() -> str:
    return r"\A" + ",".join(_build_field_pattern(field) for field in RAW_SCHEMA) + r"\z"


def _build_field_pattern(field: StructField) -> str:
    if number_pattern := _NUMBER_PATTERNS.get(field.dataType):
        return rf'(?:{number_pattern}|"(?:{number_pattern})?")?'
    return r'(?:(?:"[^"]*+")++|[^",][^,]*+)?'
