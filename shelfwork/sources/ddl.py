"""Parse and generate the CREATE TABLE and COPY statements of a SQL dump."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from shelfwork.functions.copy_text import Field

# Matches the COPY header before a table's data lines. Valid as both a Java and a Python regex.
COPY_PATTERN = r"(?i)\ACOPY +([^\t(]+?) *(?:\(([^\t]*)\))? +FROM +stdin *; *$"

# SQL aliases for each Spark type. The first alias is used when generating DDL.
_TYPE_ALIASES = {
    "smallint": ("smallint", "int2", "smallserial"),
    "int": ("integer", "int", "int4", "serial"),
    "bigint": ("bigint", "int8", "bigserial"),
    "decimal": ("numeric", "decimal"),
    "float": ("real", "float4"),
    "double": ("double precision", "float8"),
    "string": ("text", "character varying", "varchar", "character", "char"),
    "boolean": ("boolean", "bool"),
    "date": ("date",),
    "timestamp_ntz": ("timestamp without time zone", "timestamp"),
}
_SPARK_TYPE_BY_ALIAS = {
    alias: dtype for dtype, aliases in _TYPE_ALIASES.items() for alias in aliases
}
_CONSTRAINT_KEYWORDS = "constraint|primary|foreign|unique|check|exclude"
_COLUMN_PATTERN = re.compile(
    rf'("[^"]+"|\S+) (.+?)( (?:{_CONSTRAINT_KEYWORDS}|not|null|default|references|collate|generated)\b.*)?',
    re.IGNORECASE,
)
_CREATE_TABLE_PATTERN = re.compile(
    r"(?i)create (?:unlogged )?table (?:if not exists )?([^(]+?) ?\((.*)"
)
_TOKEN_PATTERN = re.compile(
    r"""(?P<skipped> --[^\n]* | /\*.*?\*/ | ^\\[a-z][^\n]* )
      | (?P<text> \b[Ee]'(?:[^'\\]|\\.)*' | '[^']*' | (?<!\w)(?P<tag>\$\w*\$).*?(?P=tag) )
      | "[^"]*"
      | (?P<unclosed> /\* | ['"] | (?<!\w)\$\w*\$ )""",
    re.DOTALL | re.MULTILINE | re.VERBOSE,
)


class InvalidDumpError(ValueError):
    """Raised when a dump is truncated, is inconsistent or has content a store does not support."""


def build_create_table_statement(table: str, columns: Sequence[tuple[str, str]]) -> str:
    """Build a CREATE TABLE statement from (column name, Spark type) pairs."""

    def format_column(name: str, dtype: str) -> str:
        base_type, paren, type_args = dtype.partition("(")
        if base_type not in _TYPE_ALIASES:
            raise ValueError(f"a dump has no type for {table}.{name}, which is {dtype}")
        return f"    {_quote_identifier(name)} {_TYPE_ALIASES[base_type][0]}{paren}{type_args}"

    body = ",\n".join(format_column(*column) for column in columns)
    return f"CREATE TABLE {_quote_identifier(table)} (\n{body}\n);"


def build_copy_statement(table: str, columns: Sequence[str]) -> str:
    """Build the COPY statement that precedes a table's data lines."""
    return f"COPY {_quote_identifier(table)} ({', '.join(map(_quote_identifier, columns))}) FROM stdin;"


def parse_copy_statement(line: str) -> tuple[str, list[str] | None]:
    """Parse a COPY statement into its table name and column list (None if omitted)."""
    table, columns = re.match(COPY_PATTERN, line).groups()
    return _parse_table_name(table), columns and [
        _normalize_identifier(column.strip()) for column in columns.split(",")
    ]


def split_statements(sql: str) -> list[str] | None:
    """Split SQL into statements, stripping comments and string literals.

    The last element is whatever follows the final semicolon. Returns None if a comment or quote is
    unterminated.
    """
    if any(token["unclosed"] for token in _TOKEN_PATTERN.finditer(sql)):
        return None
    stripped = _TOKEN_PATTERN.sub(
        lambda token: " " if token["skipped"] or token["text"] else token[0], sql
    )
    return [" ".join(statement.split()) for statement in stripped.split(";")]


def created(statement: str) -> tuple[str, list[Field]] | None:
    """Parse a statement from `split_statements` into its table name and fields.

    Returns None if it is not a CREATE TABLE statement.
    """
    if not (match := _CREATE_TABLE_PATTERN.match(statement)):
        return None
    table = _parse_table_name(match[1])
    elements = _split_table_elements(match[2])
    fields = [
        _parse_field(element)
        for element in elements
        if not re.match(rf"(?i)({_CONSTRAINT_KEYWORDS})\b", element)
    ]
    if not fields or len({field.name.lower() for field in fields}) < len(fields):
        raise InvalidDumpError(
            f"table {table} needs columns whose names differ in more than case"
        )
    return table, fields


def _split_table_elements(body: str) -> Iterator[str]:
    """Split a CREATE TABLE body on top-level commas, stopping at its closing parenthesis."""
    depth = start = 0
    for delimiter in re.finditer("[(),]", body):
        depth += (delimiter[0] == "(") - (delimiter[0] == ")")
        if depth < 0 or (depth, delimiter[0]) == (0, ","):
            yield body[start : delimiter.start()].strip()
            start = delimiter.end()
        if depth < 0:
            return
    raise InvalidDumpError(f"a list of columns is not closed: ({body}")


def _parse_field(definition: str) -> Field:
    if not (match := _COLUMN_PATTERN.fullmatch(definition)):
        raise InvalidDumpError(f"a column needs a name and a type: {definition!r}")
    name, sql_type, constraints = match.groups("")
    dtype = _SPARK_TYPE_BY_ALIAS.get(re.sub(r" ?\([\d, ]*\)", "", sql_type).lower())
    type_args = [int(arg) for arg in re.findall(r"\b\d+", sql_type)]
    if dtype == "decimal":
        precision, scale, *_ = *type_args, 0, 0
        dtype = (
            f"decimal({precision},{scale})"
            if max(scale, 1) <= precision <= 38
            else None
        )
    if dtype is None:
        raise InvalidDumpError(f"a store cannot hold column {name} of type {sql_type}")
    is_required = bool(re.search("(?i)(?<! is) not null| primary key", constraints))
    return Field(
        _normalize_identifier(name),
        dtype,
        is_required,
        type_args[0] if dtype == "string" and type_args else None,
    )


def _parse_table_name(qualified_name: str) -> str:
    """Return the unqualified table name, checking that it is safe to use as a directory name."""
    name = _normalize_identifier(qualified_name.rpartition(".")[2])
    if not re.fullmatch(r"(?a)[A-Za-z]\w*", name):
        raise InvalidDumpError(f"a store cannot hold a table called {name!r}")
    return name


def _normalize_identifier(identifier: str) -> str:
    if not re.fullmatch(r'\w+|"[\w -]+"', identifier):
        raise InvalidDumpError(f"a store cannot use the name {identifier}")
    return identifier.strip('"') if identifier.startswith('"') else identifier.lower()


def _quote_identifier(name: str) -> str:
    return name if re.fullmatch(r"[a-z_][a-z0-9_]*", name) else f'"{name}"'
