"""Parse SQL dump metadata, which takes a few lines per table regardless of table size."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

from issuemill.functions.mysql import spark_type

SIGNATURE = "-- issuemill SQL dump"
ROW_COUNTS_COMMENT = "-- Rows dumped: "
NAME = r"`(?:[^`]|``)+`|[\w$]+"

_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
# Version comments such as /*!40101 ... */ contain only settings, views and triggers.
_COMMENT = r"/\*.*?\*/|(?:--(?=\s)|#)[^\n]*"
_CREATE_TABLE = rf"(?is)CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?({NAME})\s*\((.*)"
_COLUMN = rf"(?is)({NAME})\s+(\w+)\s*(?:\(([\d\s,]+)\))?\s*(unsigned\b)?"
_INDEX = r"(?:PRIMARY|UNIQUE|KEY|INDEX|CONSTRAINT|FOREIGN|FULLTEXT|SPATIAL|CHECK)\b"
# Statements that change neither the columns nor the rows of the dumped tables.
_IGNORED_STATEMENT = (
    r"(?is)(?:SET|USE|LOCK|UNLOCK|DROP|BEGIN|START|COMMIT|FLUSH|CHANGE|ANALYZE)\b"
    r"|(?:CREATE|ALTER)\s+(?:DATABASE|SCHEMA)\b"
    r"|CREATE\s[^(]*?\b(?:INDEX|VIEW|TRIGGER|FUNCTION|PROCEDURE|EVENT)\b"
    rf"|ALTER\s+TABLE\s+(?:{NAME})\s+(?:(?:DIS|EN)ABLE\s+KEYS|ADD\s+{_INDEX})"
)

Position = dict[str, Any]


class DumpError(Exception):
    """Raised when a dump is missing, unreadable, malformed or incomplete."""


@dataclass
class DumpMetadata:
    """Spark column types for each table, and the expected ``row_counts`` if present.

    ``asides`` holds the line ranges of stored routines and comments, whose INSERTs must be skipped.
    """

    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    asides: list[dict[str, Position]] = field(default_factory=list)

    @classmethod
    def of(cls, lines: Iterable[tuple[Position, str]]) -> DumpMetadata:
        """Parse metadata from the dump's non-data lines, given in file order."""
        metadata = cls()
        pending = ""
        skip_start = None
        delimiter = ";"
        has_signature = False
        for position, line in lines:
            has_signature |= line == SIGNATURE
            if line.startswith(ROW_COUNTS_COMMENT):
                metadata.row_counts = json.loads(line.removeprefix(ROW_COUNTS_COMMENT))
            elif not pending and (
                match := re.fullmatch(r"(?i)\s*DELIMITER\s+(\S+)\s*", line)
            ):
                delimiter = match[1]
            elif delimiter == ";":
                *statements, pending = _split(f"{pending}\n{line}\n", ";")
                for statement in filter(None, statements):
                    metadata._take(statement)
            if delimiter != ";" or pending.startswith("/*"):
                skip_start = skip_start or position
            elif skip_start:
                metadata.asides.append({"first": skip_start, "last": position})
                skip_start = None
        if pending or skip_start or (has_signature and not metadata.row_counts):
            raise DumpError(f"the dump breaks off: {pending[:100]!r}")
        if not metadata.tables:
            raise DumpError("the dump defines no table")
        return metadata

    def _take(self, statement: str) -> None:
        if match := re.match(_CREATE_TABLE, statement):
            table = unquote_name(match[1])
            if table in self.tables:
                raise DumpError(
                    f"table {table} is defined twice; dump one database at a time"
                )
            self.tables[table] = dict(_parse_columns(table, match[2]))
        elif not re.match(_IGNORED_STATEMENT, statement):
            raise DumpError(f"a dump cannot hold the statement {statement[:100]!r}")


def unquote_name(name: str) -> str:
    """Remove backtick quoting from an identifier."""
    return name[1:-1].replace("``", "`") if name.startswith("`") else name


def _parse_columns(table: str, body: str) -> Iterator[tuple[str, str]]:
    for definition in _split(body, ","):
        if not re.match(_INDEX, definition, re.IGNORECASE):
            match = re.match(_COLUMN, definition)
            dtype = match and spark_type(match[2], match[3], unsigned=bool(match[4]))
            if not dtype:
                raise DumpError(
                    f"table {table} has a column of unknown type: {definition!r}"
                )
            yield unquote_name(match[1]), dtype


def _split(text: str, separator: str) -> list[str]:
    """Split SQL text on separators outside quotes and parentheses.

    Splitting on commas stops at an unmatched closing parenthesis. Comments are stripped, but an
    unterminated block comment is kept in the last part.
    """
    parts, depth = [""], 0
    token_pattern = rf"""({_COMMENT})|({_QUOTED}|(?:/\*|['"`]).*|\w+|.)"""
    for comment, token in re.findall(token_pattern, text, re.DOTALL):
        depth += (token == "(") - (token == ")")
        if depth < 0 and separator == ",":
            break
        if token == separator and not depth:
            parts.append("")
        else:
            parts[-1] += " " if comment else token
    return [part.strip() for part in parts]
