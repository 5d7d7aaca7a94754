"""Content-based hash key that identifies a transaction across deliveries."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, regexp_extract, sha2

# Ordered key columns and their separator. Changing either changes every transaction ID.
KEY_FIELDS = ("nameorig", "namedest", "step", "amount")
KEY_SEPARATOR = "||"


def concat_key_fields() -> Column:
    """Concatenate the key fields into the hash input, e.g. ``C17||M42||5||100.0``.

    Null fields are omitted along with their separators. ``amount`` must already be a double,
    because its string representation (``100.0``, ``1.0E7``, ``5.0E-4``) is part of the key.
    """
    return concat_ws(KEY_SEPARATOR, *KEY_FIELDS)


def transaction_id(key_col: Column | None = None) -> Column:
    """Return the SHA-256 of :func:`concat_key_fields`, or a precomputed ``key_col``, as 64 hex digits.

    ``type`` is not part of the key, so a redelivery can correct it. ``amount`` is part of the key,
    so a corrected amount produces a new transaction ID.
    """
    return sha2(concat_key_fields() if key_col is None else key_col, 256)


def step_in_key() -> Column:
    """Return the step shared by all rows with this transaction ID and a non-null step.

    Use the row's own step if present; otherwise parse it from the key, where another field may take
    its position: ``C17||48||100.0`` is either destination "48" with a null step, or step 48 with a
    null destination.
    """
    separator = re.escape(KEY_SEPARATOR)
    extracted_step = regexp_extract(
        concat_key_fields(), rf"{separator}(-?[0-9]+){separator}[^|]+\z", 1
    )
    return coalesce("step", extracted_step.try_cast("int"))
