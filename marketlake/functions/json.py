"""Column expressions that read raw JSON bodies strictly.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``;
a body that is not valid JSON (truncated, HTML, empty) parses to NULL.
Field types are then checked exactly with ``schema_of_variant`` so that a
price sent as text is told apart from a number, and an integer from a
fraction.  Everything here is a built-in JVM expression: no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold an integer value.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Whole numbers from here on, up or down, do not fit into BIGINT.
BIGINT_END = float(1 << 63)
# Variant type names that hold a non-integer number.
FRACTION_KINDS = ("DOUBLE", "FLOAT")


def parse_body(body: Column | str) -> Column:
    """VARIANT of a JSON text; NULL when the text is not valid JSON."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(body)


def field(v: Column, path: str) -> Column:
    """Sub-variant at a JSON path such as ``$.brand.name``; NULL when absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """Type name of the value at ``path``: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID (a JSON null) or NULL when absent."""
    return F.schema_of_variant(field(v, path))


def is_missing(v: Column, path: str) -> Column:
    """True when the key is absent or holds a JSON null."""
    k = kind(v, path)
    return k.isNull() | (k == "VOID")


def is_integer(v: Column, path: str) -> Column:
    return kind(v, path).isin(*INTEGER_KINDS)


def is_number(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isin(*INTEGER_KINDS) | k.isin(*FRACTION_KINDS) | k.startswith("DECIMAL")


def is_text(v: Column, path: str) -> Column:
    return kind(v, path) == "STRING"


def is_object(v: Column, path: str) -> Column:
    return kind(v, path).startswith("OBJECT")


def is_array(v: Column, path: str) -> Column:
    return kind(v, path).startswith("ARRAY")


def optional_ok(v: Column, path: str, check) -> Column:
    """A declared optional field is fine when absent, null, or of its type."""
    return is_missing(v, path) | check(v, path)


def get_long(v: Column, path: str) -> Column:
    """The integer at ``path``, NULL when absent, null or not an integer."""
    return F.when(is_integer(v, path), F.variant_get(v, path, "bigint"))


def get_double(v: Column, path: str) -> Column:
    """The number at ``path`` as DOUBLE, NULL when absent, null or not a number."""
    return F.when(is_number(v, path), F.variant_get(v, path, "double"))


def get_text(v: Column, path: str) -> Column:
    """The text at ``path`` exactly as sent, NULL when absent, null or not text."""
    return F.when(is_text(v, path), F.variant_get(v, path, "string"))


class Kinds:
    """Type names of several paths, computed once each.

    ``Kinds.columns(v, paths)`` gives one column per path (to select in a
    projection of its own); ``Kinds(...)`` then answers type questions from
    those columns instead of re-inspecting the variant for every use.
    """

    def __init__(self, v: Column, paths):
        self.v = v
        self.names = {p: "_k" + "".join(ch if ch.isalnum() else "_" for ch in p) for p in paths}

    def columns(self) -> list[Column]:
        return [F.schema_of_variant(field(self.v, p)).alias(n) for p, n in self.names.items()]

    def kind(self, path: str) -> Column:
        return F.col(self.names[path])

    def missing(self, path: str) -> Column:
        k = self.kind(path)
        return k.isNull() | (k == "VOID")

    def integer(self, path: str) -> Column:
        return self.kind(path).isin(*INTEGER_KINDS)

    def present(self, path: str) -> Column:
        """True when the key is there, also with a JSON null."""
        return self.kind(path).isNotNull()

    def whole(self, path: str) -> Column:
        """True for a number without a fraction that fits into BIGINT: 3 and 3.0, not 3.5 or 1e30."""
        number = self.double(path)
        return self.integer(path) | F.coalesce((number % 1 == 0) & (F.abs(number) < BIGINT_END), F.lit(False))

    def whole_value(self, path: str) -> Column:
        return F.coalesce(self.long(path), F.when(self.whole(path), self.double(path).try_cast("bigint")))

    def number(self, path: str) -> Column:
        k = self.kind(path)
        return k.isin(*INTEGER_KINDS) | k.isin(*FRACTION_KINDS) | k.startswith("DECIMAL")

    def text(self, path: str) -> Column:
        return self.kind(path) == "STRING"

    def obj(self, path: str) -> Column:
        return self.kind(path).startswith("OBJECT")

    def optional(self, path: str, check) -> Column:
        return self.missing(path) | check(path)

    def long(self, path: str) -> Column:
        return F.when(self.integer(path), F.variant_get(self.v, path, "bigint"))

    def double(self, path: str) -> Column:
        return F.when(self.number(path), F.variant_get(self.v, path, "double"))

    def string(self, path: str) -> Column:
        return F.when(self.text(path), F.variant_get(self.v, path, "string"))
