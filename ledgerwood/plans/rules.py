"""Data quality constraints for the input tables."""

from decimal import Decimal

from ledgerwood.operators.checks import ColumnConstraint

DOMAINS = {
    "instruments": {
        "code": ColumnConstraint(max_length=12),
        "name": ColumnConstraint(max_length=30),
    },
    "trades": {
        "side": ColumnConstraint(required=True, one_of=("B", "S")),
        "qty": ColumnConstraint(required=True, above=0),
    },
    "persons": {
        "full_name": ColumnConstraint(required=True, max_length=256),
        "surname": ColumnConstraint(max_length=50),
        "user_name": ColumnConstraint(max_length=40),
    },
    "id_docs": {
        "doc_type": ColumnConstraint(max_length=1),
        "doc_number": ColumnConstraint(max_length=50),
        "doc_serial": ColumnConstraint(max_length=50),
    },
    "txns": {
        "txn_type": ColumnConstraint(max_length=1),
        "currency": ColumnConstraint(max_length=3),
    },
    "purchases": {
        "customer_id": ColumnConstraint(required=True),
        "amount": ColumnConstraint(required=True),
        "ord_time": ColumnConstraint(required=True),
    },
    "activities": {
        "mer_name": ColumnConstraint(max_length=120),
        "mer_code": ColumnConstraint(max_length=120),
        "year_start": ColumnConstraint(max_magnitude=9999),
        "year_stop": ColumnConstraint(max_magnitude=9999),
        "fin": ColumnConstraint(max_magnitude=Decimal("9999.9999")),
        "type_fin": ColumnConstraint(one_of=(0, 1)),
    },
}

# Declared unique keys, plus the keys that lookups assume are unique.
KEYS = {
    "txns": ["txn_id"],
    "trades": ["trade_id"],
    "quotes": ["instrument_id", "quote_date"],
    "activities": ["mer_name", "mer_code"],
    "activity_members": ["mer_id", "usr_id"],
    "persons": ["user_name"],
}

# Referenced column -> foreign key columns that reference it.
FOREIGN_KEYS = {
    "instruments.instrument_id": ["quotes.instrument_id", "trades.instrument_id"],
    "persons.person_id": [
        "id_docs.client_id",
        "txns.client_id",
        "purchases.customer_id",
        "books.author_id",
        "loans.subscriber_id",
        "activity_members.usr_id",
    ],
    "books.book_id": ["loans.book_id"],
    "activities.m_id": ["activity_members.mer_id"],
    "activities.mer_node": ["activities.mer_parent"],
}

# Library relationship -> (table, left column, right column, declared cardinality).
RELATIONS = {
    "author_book": ("books", "author_id", "book_id", "1-M"),
    "genre_book": ("books", "genre", "book_id", "1-M"),
    "section_book": ("books", "section_id", "book_id", "1-1"),
    "subscriber_book": ("loans", "subscriber_id", "book_id", "M-M"),
}

# Functional dependencies in denormalized tables: table -> (determinant, dependent columns).
DEPENDENCIES = {
    "books": ("section_id", ["section_name", "max_count"]),
    "persons": ("firm_id", ["firm_name", "firm_address"]),
}

# Surrogate key column of each table where a duplicate row is inserted with a new ID.
ENTRY_IDS = {
    "id_docs": "doc_id",
    "txns": "txn_id",
    "purchases": "purchase_id",
    "activity_members": "mtu_id",
}


def get_domains(table: str, *columns: str) -> dict[str, ColumnConstraint]:
    """Return the table's domain constraints for ``columns``, or all of them if none are given."""
    return {name: DOMAINS[table][name] for name in columns or DOMAINS[table]}
