"""Windows-1252 decoding and CSV field splitting for legacy exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows-1252 bytes 0x80-0x9F, in byte order, and the characters they stand for.
# The five bytes the code page leaves undefined (0x81, 0x8D, 0x8F, 0x90, 0x9D)
# keep their ISO-8859-1 control character.
CP1252_HIGH_BYTES = (
    "\u0080\u0082\u0083\u0084\u0085\u0086\u0087\u0088\u0089\u008a\u008b\u008c\u008e"
    "\u0091\u0092\u0093\u0094\u0095\u0096\u0097\u0098\u0099\u009a\u009b\u009c\u009e\u009f"
)
CP1252_HIGH_CHARS = (
    "€‚ƒ„…†‡ˆ‰Š‹ŒŽ"
    "‘’“”•–—˜™š›œžŸ"
)


def decode_windows1252(raw: Column) -> Column:
    """Text of windows-1252 bytes.

    Spark's decoder only offers ISO-8859-1, which agrees with windows-1252 except
    for bytes 0x80-0x9F; those are mapped afterwards with one ``translate``.
    """
    return F.translate(F.decode(raw, "ISO-8859-1"), CP1252_HIGH_BYTES, CP1252_HIGH_CHARS)


# Options for RFC 4180 CSV: double quotes enclose a field, a doubled quote inside
# stands for one, and nothing is trimmed.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def csv_fields(line: Column, width: int) -> Column:
    """The fields of one CSV record as an array of ``width`` strings; empty fields are null."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.transform(
        F.array(*[parsed[f"c{i}"] for i in range(width)]),
        lambda v: F.when(v != "", v),
    )
