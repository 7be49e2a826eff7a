"""Read and write CSV extracts, preserving string values exactly.

Quoting follows RFC 4180. A null is an empty field and an empty string is ``""``.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ISO_DATE = r"^[+-]?\d{4,}-\d{2}-\d{2}$"
_CORRUPT_RECORD_COLUMN = "_ragged_record"


def write_extract(rows: DataFrame, path: str) -> None:
    """Write rows to a new directory of CSV files with headers; dates use ``yyyy-MM-dd``."""
    string_df = rows.select(*(col(name).cast("string") for name in rows.columns))
    string_df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def _parse_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, DateType):
        # A plain cast would also accept "2012" or "2012-03-01 or so" as a date.
        raw_value = when(raw_value.rlike(_ISO_DATE), raw_value)
    return raw_value.try_cast(field.dataType)


def read_extract(
    spark: SparkSession, path: str | list[str], schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read a CSV extract using ``schema`` and add a ``malformed`` flag.

    Unparsable fields become null. Rows with such a field or the wrong field count are flagged and
    keep their other values. The read fails if a header does not match the schema. Multiline fields
    make the files unsplittable (one task per file), so deliver a large extract as many files.
    """
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    raw_df = spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine="true",
        enforceSchema="false",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Use a null marker that no file contains, so only unquoted empty fields are read as null.
        nullValue=uuid4().hex,
    ).csv(path, schema=raw_schema)
    is_malformed = col(_CORRUPT_RECORD_COLUMN).isNotNull()
    for field in schema:
        is_malformed |= col(field.name).isNotNull() & _parse_field(field).isNull()
    return raw_df.select(
        *(_parse_field(field).alias(field.name) for field in schema),
        is_malformed.alias("malformed"),
    )
