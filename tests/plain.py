"""The library's text rules in plain Python, to compare results with."""

from __future__ import annotations

import re


def decode(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def lines(text: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text)
    return parts[:-1] if parts[-1] == "" else parts


def words(line: str) -> list[str]:
    """What ``String.split(" ")`` gives: no trailing empty words."""
    return line.rstrip(" ").split(" ") if line.rstrip(" ") or line == "" else []


def batch(micros: int, seconds: int = 5) -> int:
    return micros - micros % (seconds * 1_000_000)
