"""Schemas for the store's tables and the raw files in a delivery."""

from __future__ import annotations

LIST_PRICE_TYPE = "decimal(12,2)"
# A scale of 4 exactly represents a list price after any integer percentage discount.
SALE_PRICE_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
# Percentages are integers unless an export has fractions. Sale prices then round to four decimals.
FRACTIONAL_PERCENT_TYPE = "decimal(14,4)"

# Columns of the tab-separated files in a delivery, in file order. All are strings.
RAW_COLUMNS = {
    "books_raw": (
        "author_name",
        "book_name",
        "format",
        "pages",
        "editorial",
        "publication_date",
        "language",
        "isbn",
    ),
    "prices_raw": ("isbn", "price"),
    "users_raw": ("uid", "nick", "name", "join_date", "ccard", "expiration"),
    "sales_raw": ("invoiceid", "user_id", "isbn", "sale_date"),
}

TABLES = {
    **{name: dict.fromkeys(columns, "string") for name, columns in RAW_COLUMNS.items()},
    "books": {"id": "bigint", "title": "string", "publication_date": "date"},
    "book_authors": {"id": "bigint", "book_id": "bigint", "author_name": "string"},
    "editions": {
        "isbn": "string",
        "book_id": "bigint",
        "editorial_name": "string",
        "editor_name": "string",
        "language": "string",
        "price": LIST_PRICE_TYPE,
        "info": "string",
    },
    "product": {"id": "bigint", "edition_id": "string"},
    "discounts": {
        "id": "bigint",
        "isbn": "string",
        "discount": "int",
        "start_date": "date",
        "end_date": "date",
    },
    "users": {
        "id": "bigint",
        "name": "string",
        "nick": "string",
        "card": "string",
        "expenses": TOTAL_TYPE,
    },
    "sales": {
        "id": "bigint",
        "invoiceid": "bigint",
        "user_id": "bigint",
        "isbn": "string",
        "price": SALE_PRICE_TYPE,
        "discount_id": "bigint",
        "payment_method": "int",
        "sale_date": "date",
    },
    "scores": {
        "seq": "bigint",
        "isbn": "string",
        "title": "string",
        "score": "int",
        "book_id": "bigint",
    },
    "requests": {
        "seq": "bigint",
        "sent_at": "timestamp_ntz",
        "command": "string",
        "nick": "string",
        "isbns": "array<string>",
        "invoiceid": "bigint",
        "discount": "int",
        "start_date": "string",
        "end_date": "string",
        "title": "string",
        "score": "int",
    },
}

# Auto-increment columns whose values the store generates.
SERIAL_COLUMNS = {
    "books": ("id",),
    "book_authors": ("id",),
    "discounts": ("id",),
    "sales": ("id", "invoiceid"),
}

# A payment method's ID is its index in this tuple. Sales without one default to card.
PAYMENT_METHODS = ("Credit Card", "Cash", "Bitcoin")
CARD_PAYMENT_ID = 0

# Request log commands.
BUY_COMMAND = "buy add"
CANCEL_COMMAND = "buy del"
CAMPAIGN_COMMAND = "sale"
SCORE_COMMAND = "score"

MIN_SCORE = 1
MAX_SCORE = 100


def build_schema_ddl(table: str, **overrides: str) -> str:
    """Return a table's schema as a DDL string, with columns added or retyped by `overrides`."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in (TABLES[table] | overrides).items()
    )
