"""Typed reads of VARIANT values with the envelope's coercion rules.

JSON is parsed once into VARIANT columns; these helpers turn a field into a
Spark type while telling apart "absent or JSON null" from "present but of a
type the field does not accept".  Every helper returns a pair of columns
``(value, bad)``; ``bad`` is true only when the field is present and
unacceptable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_type(v: Column) -> Column:
    """The variant's type name (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    """True when the field is absent (SQL null) or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]


def is_number_type(t: Column) -> Column:
    """True for the type names schema_of_variant gives JSON numbers."""
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def is_structured_type(t: Column) -> Column:
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def text_field(v: Column, t: Column | None = None) -> tuple[Column, Column]:
    """A string field: strings as is, numbers and booleans as their text.

    Objects and arrays are not accepted.  ``t`` is the field's type name
    (``schema_of_variant``) when the caller has computed it already.
    """
    t = variant_type(v) if t is None else t
    structured = is_structured_type(t)
    value = F.when(is_json_null(v) | structured, F.lit(None).cast("string")).otherwise(
        _get(v, "$", "string"))
    bad = F.coalesce(~is_json_null(v) & structured, F.lit(False))
    return value, bad


def as_spelled(value: Column, t: Column, json_text: Column, name: str) -> Column:
    """A text field's value; a fraction as it is written in the JSON text (``7.10``, not ``7.1``).

    Parsing keeps a number's value but not its spelling, so two ids could
    become one.  Of several members of that name, the last with the parsed
    value counts.
    """
    written = F.regexp_extract_all(json_text, F.lit(f'"{name}"\\s*:\\s*(-?\\d[\\d.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda text: text.try_cast("double") == value.try_cast("double"))
    fraction = t.isin(*_FLOAT_TYPES) | t.startswith("DECIMAL")
    return F.when(fraction, F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def epoch_field(v: Column, t: Column | None = None) -> tuple[Column, Column]:
    """An epoch-millisecond field.

    Integers are taken as is, fractions are truncated toward zero and
    numeric strings are read the same way.  Absent or null gives 0; any
    other value (text that is no number, booleans, objects, arrays,
    numbers out of range) is not accepted.
    """
    t = variant_type(v) if t is None else t
    as_number = F.when(is_number_type(t), _get(v, "$", "bigint"))
    as_text = F.when(t == F.lit("STRING"), _text_to_epoch(_get(v, "$", "string")))
    value = F.coalesce(as_number, as_text)
    null = is_json_null(v)
    bad = F.coalesce(~null & value.isNull(), F.lit(False))
    return F.when(null, F.lit(0).cast("bigint")).otherwise(value), bad


def _text_to_epoch(text: Column) -> Column:
    """The number in a text without its fraction.

    A cast would round digits beyond the decimal's scale, so a plain
    number's fraction is cut off before it.
    """
    plain = F.regexp_replace(text, r"^(\s*[+-]?\d+)\.\d*(\s*)$", "$1$2")
    return plain.try_cast("decimal(38,9)").try_cast("bigint")


def object_field(v: Column, json_text: Column | None = None) -> tuple[Column, Column]:
    """An object field (the payload): an object, absent or JSON null.

    ``json_text`` is the field's JSON text when the caller has it already;
    an object's text starts with a brace, so no schema walk is needed.
    """
    json_text = F.to_json(v) if json_text is None else json_text
    null = is_json_null(v)
    bad = F.coalesce(~null & ~json_text.startswith("{"), F.lit(False))
    return F.when(null, F.lit(None)).otherwise(v), bad


def number_at(v: Column, path: str) -> Column:
    """A JSON number at ``path`` as a double; anything else gives null."""
    item = _get(v, path, "variant")
    return F.when(is_number_type(variant_type(item)), _get(item, "$", "double"))


def integer_at(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` as a bigint; fractions and others give null."""
    item = _get(v, path, "variant")
    return F.when(variant_type(item).isin(*_INTEGER_TYPES), _get(item, "$", "bigint"))


def boolean_at(v: Column, path: str) -> Column:
    """A JSON ``true`` or ``false`` at ``path``; anything else gives null."""
    item = _get(v, path, "variant")
    return F.when(variant_type(item) == F.lit("BOOLEAN"), _get(item, "$", "boolean"))


def string_at(v: Column, path: str) -> Column:
    """A JSON string at ``path`` exactly as sent; anything else gives null."""
    item = _get(v, path, "variant")
    return F.when(variant_type(item) == F.lit("STRING"), _get(item, "$", "string"))


def number_array_at(v: Column, path: str) -> Column:
    """A JSON array of numbers at ``path`` as ``array<double>``, in order.

    Null when the value is no array or any element is not a number.
    """
    items = _get(v, path, "array<variant>")
    all_numbers = F.forall(items, lambda x: is_number_type(variant_type(x)))
    return F.when(items.isNotNull() & all_numbers,
                  F.transform(items, lambda x: _get(x, "$", "double")))


def payload_json_text(payload: Column) -> Column:
    """The payload as JSON text; ``null`` when the payload is absent or null."""
    return F.coalesce(F.to_json(payload), F.lit("null"))
