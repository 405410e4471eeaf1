"""Decoding of stream payloads: strict base64, UTF-8 validation and JSON objects.

The checks run in this order and the first failure names the reject reason, so
every record is either decoded or rejected for exactly one reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet; '=' may only pad the end.
BASE64_TEXT_PATTERN = r"^[A-Za-z0-9+/]*={0,2}$"


def compact_base64(text: Column) -> Column:
    """Base64 text with all white space removed (wrapped lines are common)."""
    return F.regexp_replace(text, r"\s+", "")


def is_strict_base64(compact: Column) -> Column:
    """True when the compacted text is standard, padded base64."""
    return (compact.isNotNull() & compact.rlike(BASE64_TEXT_PATTERN)
            & (F.length(compact) % 4 == 0))


def base64_bytes(compact: Column) -> Column:
    """The decoded bytes of strict base64 text, null when the text is not strict base64."""
    return F.when(is_strict_base64(compact), F.unbase64(compact))


def utf8_text(raw: Column) -> Column:
    """Bytes reinterpreted as text; check with :func:`is_utf8` before trusting it."""
    return raw.cast("string")


def is_utf8(text: Column) -> Column:
    return F.is_valid_utf8(text)


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (nothing but white space around it)."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    values = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    return (t.startswith("{") & t.endswith("}") & F.json_object_keys(t).isNotNull()
            & F.coalesce(values == 1, F.lit(False)))


def single_line(text: Column) -> Column:
    """Text with each line break replaced by one space, for JSON-lines output."""
    return F.regexp_replace(text, r"\r\n|\r|\n", " ")
