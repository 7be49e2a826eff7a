"""Schema definitions and validation for all input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(*required: str, **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


SCHEMAS: dict[str, StructType] = {
    "instruments": _build_schema(
        "instrument_id", instrument_id=_LONG, code=_TEXT, name=_TEXT
    ),
    "quotes": _build_schema(
        "booked_at",
        instrument_id=_LONG,
        quote_date=_DATE,
        price=_DOUBLE,
        booked_at=_TIME,
    ),
    "trades": _build_schema(
        "trade_id",
        "booked_at",
        trade_id=_LONG,
        instrument_id=_LONG,
        trade_date=_DATE,
        side=_TEXT,
        qty=_LONG,
        price=_DOUBLE,
        booked_at=_TIME,
    ),
    "persons": _build_schema(
        "person_id",
        "full_name",
        person_id=_LONG,
        full_name=_TEXT,
        surname=_TEXT,
        first_name=_TEXT,
        gender=_TEXT,
        birthday=_DATE,
        death_date=_DATE,
        user_name=_TEXT,
        firm_id=_LONG,
        firm_name=_TEXT,
        firm_address=_TEXT,
    ),
    "id_docs": _build_schema(
        "doc_id",
        doc_id=_LONG,
        client_id=_LONG,
        doc_date=_DATE,
        doc_type=_TEXT,
        doc_number=_TEXT,
        doc_serial=_TEXT,
    ),
    "txns": _build_schema(
        "txn_id",
        txn_id=_LONG,
        client_id=_LONG,
        ts=_TIME,
        txn_type=_TEXT,
        amount=DecimalType(18, 1),
        currency=_TEXT,
    ),
    "purchases": _build_schema(
        "purchase_id",
        "customer_id",
        "amount",
        "ord_time",
        purchase_id=_LONG,
        customer_id=_LONG,
        amount=DecimalType(19, 4),
        ord_time=_TIME,
    ),
    "books": _build_schema(
        "book_id",
        book_id=_LONG,
        title=_TEXT,
        author_id=_LONG,
        genre=_TEXT,
        cost=DecimalType(18, 2),
        section_id=_LONG,
        section_name=_TEXT,
        max_count=_INT,
    ),
    "loans": _build_schema(
        book_id=_LONG, subscriber_id=_LONG, loan_date=_DATE, return_date=_DATE
    ),
    "activities": _build_schema(
        "m_id",
        "mer_node",
        m_id=_LONG,
        mer_name=_TEXT,
        mer_code=_TEXT,
        mer_parent=_LONG,
        mer_node=_LONG,
        cp=_LONG,
        year_start=_INT,
        year_stop=_INT,
        fin=DecimalType(18, 4),
        type_fin=_INT,
    ),
    "activity_members": _build_schema(
        "mtu_id", mtu_id=_LONG, mer_id=_LONG, usr_id=_LONG
    ),
    "activity_requests": _build_schema(
        "request_id",
        "kind",
        request_id=_LONG,
        kind=_TEXT,
        mer_name=_TEXT,
        mer_code=_TEXT,
        other_name=_TEXT,
        other_code=_TEXT,
        user_name=_TEXT,
        new_user_name=_TEXT,
        cp=_LONG,
        year_start=_INT,
        year_stop=_INT,
        fin=DecimalType(18, 4),
        type_fin=_INT,
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def require_columns(df: DataFrame, schema: StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its declared type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"declared {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Enforce a table's schema: check types immediately and NOT NULL constraints on read."""
    schema = SCHEMAS[table]
    require_columns(df, schema, table)
    not_null_checks = {
        field.name: coalesce(
            field.name, raise_error(f"{table}.{field.name} must not be null")
        )
        for field in schema
        if not field.nullable
    }
    return df.select(*schema.names).withColumns(not_null_checks)
