"""Exceptions for rejected input files. Readers raise these before any output is written."""

from __future__ import annotations

from urllib.parse import unquote


class RefusedFile(ValueError):
    """The file cannot be read without losing or altering values. Line numbers are 1-based."""

    def __init__(self, file: str, reason: str, line: int | None = None):
        self.file, self.line = unquote(file), line
        super().__init__(f"{self.file}{f', line {line}' if line else ''}: {reason}")


class BadEncoding(RefusedFile):
    """The file contains bytes that are invalid in its encoding."""


class MalformedFile(RefusedFile):
    """The file cannot be parsed as a table or does not match the expected schema."""
