"""JSON decoding helpers.

Bodies and messages arrive as JSON text. Decoding them with ``from_json`` keeps the work
inside the JVM; nothing here calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_MAP = "map<string,string>"
# The parser accepts these departures from JSON unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_object(text: Column, parsed: Column) -> Column:
    """``parsed`` where ``text`` ends with a closing brace, else null.

    The parser stops at the end of the first object and would accept any text after it.
    """
    return F.when(F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}")), parsed)


def is_json(text: Column) -> Column:
    """True for any JSON value, whatever the types of its fields."""
    ends = ~F.startswith(F.ltrim(text), F.lit("{")) | F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}"))
    return F.try_parse_json(text).isNotNull() & ends


def parse_object_map(text: Column) -> Column:
    """Decode a JSON object into ``map<string,string>``; null when the text is not an object.

    Numbers, booleans and nested values become their JSON text, so a quoted ``"12.5"``
    and a bare ``12.5`` both read as ``"12.5"``.
    """
    return whole_object(text, F.from_json(text, STRING_MAP, STRICT))


def _normalise_key(key: Column) -> Column:
    return F.lower(F.replace(key, F.lit("_"), F.lit("")))


def normalised_entries(obj: Column) -> Column:
    """The decoded map as an array of ``(k, v)`` with keys lower-cased and underscores
    removed, so ``TotalAmount``, ``totalAmount`` and ``total_amount`` all read ``totalamount``.

    Normalising once per message lets each field lookup be a plain comparison.
    """
    return F.transform(
        F.map_entries(obj), lambda e: F.struct(_normalise_key(e["key"]).alias("k"), e["value"].alias("v"))
    )


def entry_value(entries: Column, name: str) -> Column:
    """First non-null value among normalised ``entries`` whose key matches ``name``."""
    wanted = name.replace("_", "").lower()
    hits = F.filter(entries, lambda e: (e["k"] == F.lit(wanted)) & e["v"].isNotNull())
    return F.try_element_at(hits, F.lit(1))["v"]


def is_int_text(text: Column) -> Column:
    """True when ``text`` is an optional minus sign followed by digits."""
    return text.rlike(r"^-?[0-9]+$")


def parse_once(df: DataFrame, parsed: Column, name: str, keep: list[str]) -> DataFrame:
    """Add column ``name`` = ``parsed`` (a ``from_json`` of the row), evaluated once per row.

    The optimizer substitutes a projected expression into every predicate pushed below
    the projection, so a filter on three decoded fields would run the JSON parser three
    more times per row. Producing the parsed value from a one-element ``inline``
    generator puts it behind a boundary that predicates cannot cross; each field is then
    a cheap access to the parsed struct.
    """
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))
