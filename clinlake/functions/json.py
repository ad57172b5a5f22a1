"""JSON column expressions built on Spark's VARIANT type.

Resources of many types share one bundle, so a bundle is parsed into a
VARIANT and fields are pulled out by path; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Field that is filled when a text is not what its schema says.
BROKEN = "_broken"
# No leniency towards what isn't JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": BROKEN}


def is_single_value(body: ColumnOrName) -> Column:
    """True when the text fills an array as one element: parsers stop at the end
    of a complete document and overlook text after it.  Only tokenizes."""
    return F.json_array_length(F.concat(F.lit("["), _col(body), F.lit("\n,0]"))) == 2


def is_json_document(body: ColumnOrName) -> Column:
    """True when the text is exactly one JSON document, whatever its size.

    The text is parsed strictly as the value of a field, and tokenized inside an
    array: only a single value fills both, and text that closes one wrapping
    early breaks the other.  No VARIANT is built, so its size limit doesn't
    apply.  Empty, truncated and non-JSON text give false, never NULL.
    """
    wrapped = F.concat(F.lit('{"document":'), _col(body), F.lit("\n}"))
    field = F.from_json(wrapped, f"struct<document: string, {BROKEN}: string>", STRICT)
    return F.coalesce(is_single_value(body) & field[BROKEN].isNull(), F.lit(False))


def parse_document(body: ColumnOrName) -> Column:
    """The text as a VARIANT when it is exactly one JSON document, else NULL."""
    b = _col(body)
    return F.when(is_json_document(b), F.try_parse_json(b))


def objects_in(body: ColumnOrName) -> Column:
    """An array with the text as a VARIANT when it is exactly one JSON object,
    else with NULL or no array at all.

    Meant for ``explode_outer``: each text is then parsed once, while a plain
    column would be parsed again in every filter and column that uses it."""
    wrapped = F.concat(F.lit('{"document":'), _col(body), F.lit("\n}"))
    fields = F.array(F.from_json(wrapped, f"struct<document: variant, {BROKEN}: string>", STRICT))
    return F.when(is_single_value(body), F.transform(
        fields, lambda f: F.when(f[BROKEN].isNull() & is_object(f["document"]), f["document"])))


def as_object_map(v: ColumnOrName) -> Column:
    """The fields of a JSON object as ``map<string, variant>``; NULL otherwise."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def object_head(v: ColumnOrName, *fields: str) -> Column:
    """The named top-level fields of a JSON object as a struct of VARIANTs.

    The struct is NULL exactly when the value is not an object (an empty
    object gives a struct of NULLs), so it doubles as a cheap object test
    that looks up only the named fields."""
    spec = ", ".join(f"`{f}`: variant" for f in fields) if fields else "`_`: variant"
    return F.try_variant_get(_col(v), "$", f"struct<{spec}>")


def is_object(v: ColumnOrName) -> Column:
    """True when the VARIANT holds a JSON object (never NULL)."""
    return F.coalesce(object_head(v).isNotNull(), F.lit(False))


def is_array(v: ColumnOrName) -> Column:
    """True when the VARIANT holds a JSON array (never NULL)."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "array<variant>").isNotNull(), F.lit(False))


def is_json_container(v: ColumnOrName) -> Column:
    """True for a JSON list or object, the values a JSON column is made for."""
    return is_object(v) | is_array(v)


def json_path(keys: list[str] | tuple[str, ...]) -> str:
    """A VARIANT extraction path for a sequence of object keys."""
    parts = []
    for key in keys:
        if '"' not in key:
            parts.append(f'["{key}"]')
        elif "'" not in key:
            parts.append(f"['{key}']")
        else:
            raise ValueError(f"object key holds both quote characters: {key!r}")
    return "$" + "".join(parts)


def value_at(v: ColumnOrName, keys: tuple[str, ...]) -> Column:
    """The VARIANT at a key path.  Paths can't quote a key that holds both
    quote characters; such a key is looked up in the object's map."""
    value, plain = _col(v), []
    for key in keys:
        if '"' in key and "'" in key:
            value = F.get(F.map_values(F.map_filter(as_object_map(F.try_variant_get(value, json_path(plain), "variant")), lambda k, _: k == key)), F.lit(0))
            plain = []
        else:
            plain.append(key)
    return F.try_variant_get(value, json_path(plain), "variant")


def get_variant(v: ColumnOrName, *keys: str) -> Column:
    """The value at a key path as a VARIANT; NULL when absent or JSON null."""
    value = F.try_variant_get(_col(v), json_path(keys), "variant")
    return F.when(~F.is_variant_null(value), value)


def get_text(v: ColumnOrName, *keys: str) -> Column:
    """The value at a key path as text: strings as given, other scalars as JSON
    text, lists and objects as JSON. NULL when absent or JSON null."""
    return F.try_variant_get(_col(v), json_path(keys), "string")


def get_string(v: ColumnOrName, *keys: str) -> Column:
    """The value at a key path only when it is a JSON string, else NULL."""
    value = F.try_variant_get(_col(v), json_path(keys), "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def variant_to_text(v: ColumnOrName) -> Column:
    """A VARIANT as text: strings unquoted, everything else as JSON."""
    return F.try_variant_get(_col(v), "$", "string")


def canonical_json(v: ColumnOrName) -> Column:
    """JSON text with object keys in a fixed order, so that two values are
    equal as parsed JSON exactly when their canonical texts are equal."""
    return F.to_json(_col(v))
