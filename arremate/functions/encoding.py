"""Windows-1252 decoding of feed bodies with a Latin-1 fallback, JVM-side.

Spark's ``decode`` rejects ``windows-1252`` under default settings, so a body
is decoded as ISO-8859-1 (one character per byte) and the 27 characters that
Windows-1252 places at bytes 0x80-0x9F are substituted with ``translate``. A
body holding one of the five bytes Windows-1252 leaves undefined is kept as
plain Latin-1 throughout, as a strict cp1252 decoder would fail on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes that Windows-1252 does not define.
UNDEFINED_BYTES = (0x81, 0x8D, 0x8F, 0x90, 0x9D)


def _cp1252_upper_control_map() -> tuple[str, str]:
    """Latin-1 characters 0x80-0x9F and their Windows-1252 meanings."""
    latin, windows = [], []
    for byte in range(0x80, 0xA0):
        if byte in UNDEFINED_BYTES:
            continue
        latin.append(chr(byte))
        windows.append(bytes([byte]).decode("cp1252"))
    return "".join(latin), "".join(windows)


_FROM, _TO = _cp1252_upper_control_map()
_UNDEFINED_CLASS = "[" + "".join(f"\\x{{{b:X}}}" for b in UNDEFINED_BYTES) + "]"


def decode_cp1252(content: Column) -> Column:
    """Decoded text with exactly one character per input byte."""
    latin1 = F.decode(content, "ISO-8859-1")
    return F.when(latin1.rlike(_UNDEFINED_CLASS), latin1).otherwise(
        F.translate(latin1, _FROM, _TO))


def decode_text(content: Column, utf8: bool = False) -> Column:
    """Decoded body; with ``utf8``, bodies that are valid UTF-8 are read as such, without a byte-order mark."""
    if not utf8:
        return decode_cp1252(content)
    text = content.cast("string")
    marked = F.when(text.startswith("\ufeff"), F.substring(text, 2, 1 << 30)).otherwise(text)
    return F.when(F.is_valid_utf8(text), marked).otherwise(decode_cp1252(content))
