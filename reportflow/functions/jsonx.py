"""JSON columns: lenient object parsing, member lookup, payload serialization and flattening.

Messages come from producers with a lenient JSON library, so an envelope may use single-quoted
or unquoted member names, a trailing comma before a closing brace, or member names that differ
only in case. A repeated member keeps its last value. Everything here is built from Spark's own
JSON reader and variant functions, so it runs inside the JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportflow.functions.text import strip_byte_order_mark

# Reader options for envelopes: single quotes are on by default; unquoted names are not.
# NaN and Infinity are not JSON, though the reader takes them unless told otherwise.
LENIENT_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# Name of the marker that is put after a text to see where its value ends.
END = "__end"
# A comma right before a closing brace. Quoted strings, and a comma without a value before it,
# are matched first and kept.
TRAILING_COMMA = r"""(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|\{[ \t\r\n]*+,)|,([ \t\r\n]*+)(?=\})"""

_MEMBERS = "map<string,variant>"
_WRAPPED = f"array<{_MEMBERS}>"


def parse_object(text: Column) -> Column:
    """Parse text that must be exactly one JSON object into ``map<string, variant>``.

    Returns null for anything else: truncated text, text after the object, two objects, or a
    top-level array, string, number, boolean or ``null``. A leading byte-order mark is ignored.

    Spark's reader stops after the first value and ignores what follows. So the text is read as
    the first element of an array with a marker after it: unless the array holds just these two,
    something else stood in the text.
    Member values are variants: member order of nested objects is not kept, values are.
    The map keeps repeated and case-variant member names in order; see ``member``.
    """
    wrapped = F.concat(F.lit("["), strip_byte_order_mark(text), F.lit(f',{{"{END}":0}}]'))
    # A trailing comma before a closing brace is accepted; only rows that fail the strict read
    # pay for the second read (coalesce evaluates its arguments lazily).
    relaxed = F.regexp_replace(wrapped, TRAILING_COMMA, "$1$2")
    return F.coalesce(
        _only_object(F.from_json(wrapped, _WRAPPED, LENIENT_OPTIONS)),
        _only_object(F.from_json(relaxed, _WRAPPED, LENIENT_OPTIONS)),
    )


def _only_object(arr: Column) -> Column:
    """The first element of an array of one object and the end marker, else null.

    Written as one fold over the array so the parse feeding it appears once in the plan.
    """
    nothing = F.lit(None).cast(_MEMBERS)
    init = F.struct(F.lit(0).alias("n"), nothing.alias("m"))

    def step(acc: Column, x: Column) -> Column:
        first = (acc["n"] == 0) & x.isNotNull()
        end = (acc["n"] == 1) & F.coalesce(F.map_contains_key(x, END), F.lit(False))
        return F.struct(F.when(first, 1).when(end, 2).otherwise(3).alias("n"), F.when(first, x).when(end, acc["m"]).otherwise(nothing).alias("m"))

    return F.aggregate(arr, init, step, lambda acc: F.when(acc["n"] == 2, acc["m"]))


def member(members: Column, name: str) -> Column:
    """Value of a member, matching the name case-insensitively; the last match wins.

    Returns a variant: SQL null when the member is absent, a variant null for JSON ``null``.
    """
    matches = F.filter(F.map_entries(members), lambda e: F.lower(e["key"]) == name.lower())
    return F.try_element_at(matches, F.lit(-1)).getField("value")


def as_object(value: Column) -> Column:
    """The members of a variant that holds an object, else null."""
    return F.try_variant_get(value, "$", _MEMBERS)


def as_array(value: Column) -> Column:
    """The elements of a variant that holds an array, else null."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_missing(value: Column) -> Column:
    """True when a variant member is absent (SQL null) or JSON ``null``."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """A variant as text: strings unquoted, other values as their JSON text, null for null."""
    return F.try_variant_get(value, "$", "string")


def as_written(text: Column, name: str, value: Column) -> Column:
    """A member's ``value`` as text, a number with the spelling it has in ``text``.

    A variant keeps what a number is worth but not how it was written (``1.50``, ``1e3``, more than 38
    digits). Where that can differ, the spelling is taken from the last member of that name with
    the same worth; so a nested member of that name, worth the same but written otherwise, can lend
    its spelling. Integers and strings need no second look.
    """
    number = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)")
    pattern = rf"""(?i)["']?\b{name}["']?\s*:\s*(-?[0-9][0-9.eE+-]*)"""
    spellings = F.filter(F.regexp_extract_all(text, F.lit(pattern), 1), lambda n: n.try_cast("double") == F.try_variant_get(value, "$", "double"))
    return F.when(number, F.coalesce(F.try_element_at(spellings, F.lit(-1)), as_text(value))).otherwise(as_text(value))


def path(name: str) -> str:
    """A variant path for one top-level member, safe for names with dots or quotes."""
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def get_member(doc: Column, name: str) -> Column:
    """A top-level member of a variant object, matching the name exactly; null otherwise."""
    return F.try_variant_get(doc, path(name), "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object (lenient names, trailing comma); never null."""
    return F.coalesce(parse_object(text).isNotNull(), F.lit(False))


def serialize_variant(value: Column) -> Column:
    """JSON text of a variant, keeping null members; the text ``null`` when absent or null."""
    return F.coalesce(F.to_json(value), F.lit("null"))


def extract_strings(doc: Column, mapping: dict[str, str]) -> list[Column]:
    """Flatten top-level members to text columns named by ``mapping`` (source -> output).

    Strings come out unquoted, other values as JSON text; a missing or null member, or a
    document that is not an object, gives the empty string. Names match exactly.
    """
    return [F.coalesce(as_text(get_member(doc, src)), F.lit("")).alias(out) for src, out in mapping.items()]


def array_size_text(doc: Column, name: str) -> Column:
    """Element count of a top-level array member as decimal text; empty text otherwise."""
    elements = as_array(get_member(doc, name))
    return F.coalesce(F.size(elements).cast("string"), F.lit(""))


def canonical_json(text: Column) -> Column:
    """Canonical JSON text for comparing documents as values (member order, number spelling).

    Null when the text is not JSON.
    """
    return F.to_json(F.try_parse_json(text))
