"""Encoding detection and strict line decoding for text files. Invalid bytes decode to null."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsort.functions.sql import literal

# Order matters: the UTF-16 LE byte-order mark is a prefix of the UTF-32 LE one.
_BOM_ENCODINGS = {
    codecs.BOM_UTF32_LE: "utf-32-le",
    codecs.BOM_UTF32_BE: "utf-32-be",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
    codecs.BOM_UTF8: "utf-8",
}

# Byte-level regexes that match complete code units with correctly paired surrogates.
_VALID_UTF16_PATTERNS = {
    "utf-16-le": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "utf-16-be": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}

# Encoding families whose lines cannot be split or decoded independently.
_UNSUPPORTED_ENCODINGS = ("utf-32", "utf-7", "iso2022", "hz")


def resolve_encoding(head: bytes, declared: str | None = None) -> str:
    """Return the encoding of the byte-order mark (BOM) in ``head``, else ``declared``, else UTF-8.

    The BOM takes precedence, as in browsers, because the sender's declaration may be out of date.
    """
    bom_encoding = next(
        (name for bom, name in _BOM_ENCODINGS.items() if head.startswith(bom)), None
    )
    try:
        name = codecs.lookup(bom_encoding or declared or "utf-8").name
    except LookupError as error:
        raise ValueError(f"There is no encoding called {declared!r}.") from error
    name = {"utf-8-sig": "utf-8", "utf-16": "utf-16-le"}.get(name, name)
    if name.startswith(_UNSUPPORTED_ENCODINGS):
        raise ValueError(
            f"Text in {name} cannot be read in parallel; convert it to UTF-8."
        )
    return name


def decode_bytes(binary_expr: str, encoding: str) -> Column:
    """Decode ``binary_expr`` to a string, or to null if it is invalid in ``encoding``.

    Unicode and single-byte encodings are decoded in the JVM. Spark does not support the East Asian
    encodings, so those fall back to a Python UDF.
    """
    latin1_expr = f"decode({binary_expr}, 'ISO-8859-1')"
    if encoding == "utf-8":
        return F.expr(f"try_validate_utf8(string({binary_expr}))")
    if pattern := _VALID_UTF16_PATTERNS.get(encoding):
        decoded_expr = f"decode({binary_expr}, 'UTF-16{encoding[-2:].upper()}')"
        return F.expr(
            f"if({latin1_expr} RLIKE {literal(pattern)}, {decoded_expr}, NULL)"
        )
    if charmap := _build_single_byte_charmap(encoding):
        invalid_pattern = (
            "[^" + "".join(f"\\x{ord(byte):02X}" for byte in charmap) + "]"
        )
        remapped = {byte: char for byte, char in charmap.items() if byte != char}
        translate_args = (
            f"{literal(''.join(remapped))}, {literal(''.join(remapped.values()))}"
        )
        decoded_expr = f"translate({latin1_expr}, {translate_args})"
        return F.expr(
            f"if({latin1_expr} RLIKE {literal(invalid_pattern)}, NULL, {decoded_expr})"
        )

    def decode(content: bytes) -> str | None:
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            return None

    return F.udf(decode, "string", useArrow=True)(F.expr(binary_expr))


def _build_single_byte_charmap(encoding: str) -> dict[str, str] | None:
    """Map each defined byte to its character, or return None for a multi-byte encoding."""
    decoder_cls = codecs.getincrementaldecoder(encoding)
    charmap = {
        chr(byte): decoder_cls("replace").decode(bytes([byte])) for byte in range(256)
    }
    if "" in charmap.values():
        return None
    return {byte: char for byte, char in charmap.items() if char != "\ufffd"}
