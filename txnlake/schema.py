"""Column names, types and value domains shared by all layers."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTION_ID = "transaction_id"
ACCOUNT_ID = "account_id"
DAY_BUCKET = "day_bucket"
INGEST_TIMESTAMP = "ingest_timestamp"
SOURCE_FILE = "source_file"
CHANGE_TYPE = "change_type"
LINEAGE_COLUMNS = (INGEST_TIMESTAMP, SOURCE_FILE)

# A ``day_bucket`` partition value. None for rows with a null ``step``.
Day = int | None

# The valid values of the ``type`` column.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Source transaction schema. ``step`` is in hours; ``oldbalanceorg`` is spelled without an "i".
RAW_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("nameorig", StringType()),
        StructField("oldbalanceorg", DoubleType()),
        StructField("newbalanceorig", DoubleType()),
        StructField("namedest", StringType()),
        StructField("oldbalancedest", DoubleType()),
        StructField("newbalancedest", DoubleType()),
        StructField("isfraud", IntegerType()),
        StructField("isflaggedfraud", IntegerType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

BRONZE_SCHEMA = StructType(
    [
        *RAW_SCHEMA,
        StructField(INGEST_TIMESTAMP, TimestampType()),
        StructField(SOURCE_FILE, StringType()),
    ]
)

SILVER_SCHEMA = StructType([StructField(TRANSACTION_ID, StringType()), *BRONZE_SCHEMA])


def select_silver_schema(*columns: str) -> StructType:
    """Return the Silver schema projected to the given columns."""
    return StructType([SILVER_SCHEMA[column] for column in columns])


# A fraud review result: the columns that identify the transaction, and its corrected label.
FRAUD_LABEL_SCHEMA = select_silver_schema(
    "nameorig", "namedest", "step", "amount", "type", "isfraud", INGEST_TIMESTAMP
)


class SchemaConflictError(ValueError):
    """Raised when incoming data changes the type of an existing column."""


def widen(stored: StructType, incoming: StructType) -> StructType:
    """Merge two schemas by appending the new columns in ``incoming`` to ``stored``.

    Schema evolution never rewrites existing files, so a column may be added but may not change
    its type. Column names are matched case-insensitively, as in Spark.
    """
    stored_types = {field.name.lower(): field.dataType for field in stored}
    new_fields = []
    for field in incoming:
        stored_type = stored_types.get(field.name.lower())
        if stored_type is None:
            new_fields.append(field)
        elif stored_type.simpleString() != field.dataType.simpleString():
            raise SchemaConflictError(
                f"Column {field.name} is stored as {stored_type.simpleString()} "
                f"but arrived as {field.dataType.simpleString()}"
            )
    return StructType([*stored, *new_fields])
