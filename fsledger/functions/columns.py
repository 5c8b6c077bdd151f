"""Scalar column functions: names, ages, units and path-list text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fsledger.schema import GIB, MIB, SECONDS_PER_DAY, TIB

_UNITS = {"MiB": MIB, "GiB": GIB, "TiB": TIB}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str | int) -> Column:
    """SQL ``div``: integer division truncating toward zero; exact for 64-bit values."""
    divisor = F.lit(b) if isinstance(b, int) else _col(b)
    return F.call_function("div", _col(a), divisor)


def null_extension_as_empty(c: Column | str = "extension") -> Column:
    """A null extension and an empty one form the same group ``""``."""
    return F.coalesce(_col(c), F.lit(""))


def base_name(path: Column | str = "path") -> Column:
    """Text after the last ``/``; the whole path if it has none, ``""`` if it ends in ``/``."""
    return F.substring_index(_col(path), "/", -1)


def directory_of(path: Column | str = "path") -> Column:
    """Text before the last ``/``; ``""`` for a path without one."""
    p = _col(path)
    keep = F.length(p) - F.length(base_name(p)) - 1
    return F.when(keep <= 0, F.lit("")).otherwise(F.substring(p, F.lit(1), keep))


def legacy_name_key(path: Column | str = "path") -> Column:
    """The duplicate key of older reports: a base name cut to ``p - d`` characters.

    ``p`` is the length of the path up to and including its last ``/`` and
    ``d`` the position of its last ``.`` counted from the end of the path
    (0 without one).  The key is ``""`` when ``p - d <= 0`` or the path has no
    ``/``.  Lengths count Unicode code points, as Spark's string functions do.
    """
    p = _col(path)
    name = base_name(p)
    upto_slash = F.length(p) - F.length(name)
    dot_from_end = F.instr(F.reverse(p), ".")
    keep = upto_slash - dot_from_end
    return (
        F.when((F.instr(p, "/") == 0) | (keep <= 0), F.lit(""))
        .otherwise(F.substring(name, F.lit(1), keep))
    )


def age_days(epoch: Column | str, as_of: int) -> Column:
    """Whole days from ``epoch`` to ``as_of``, floored, so future times are negative."""
    return F.floor((F.lit(int(as_of)) - _col(epoch)) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def whole_units(nbytes: Column | str, unit: str) -> Column:
    """Bytes in whole ``MiB``, ``GiB`` or ``TiB``, truncated toward zero."""
    return int_div(nbytes, _UNITS[unit])


def average_mib(nbytes: Column | str, count: Column | str) -> Column:
    """Whole MiB per entry, ``(nbytes div 2^20) div count``; null when count is 0."""
    c = _col(count)
    return F.when(c == 0, F.lit(None).cast("bigint")).otherwise(
        int_div(int_div(nbytes, MIB), c)
    )


def rounded_units(nbytes: Column | str, unit: str, digits: int = 3) -> Column:
    """Bytes in ``GiB`` or ``TiB`` rounded half to even, 3 decimals by default."""
    return F.bround(_col(nbytes).cast("double") / F.lit(float(_UNITS[unit])), digits)


def days_to_years(days: Column | str) -> Column:
    """Days as 365-day years, rounded half to even to one decimal."""
    return F.bround(_col(days).cast("double") / F.lit(365.0), 1)


def size_class(size: Column | str = "st_size") -> Column:
    """``k`` with ``2^k <= size < 2^(k+1)``; -1 for a zero size, null if negative.

    Uses the length of the binary representation, which is exact for every
    64-bit value, unlike a floating-point logarithm.
    """
    s = _col(size)
    return (
        F.when(s == 0, F.lit(-1))
        .when(s > 0, F.length(F.bin(s)) - 1)
        .cast("int")
    )


def strip_replacement_chars(c: Column | str) -> Column:
    """Drop every U+FFFD, the mark a decoder leaves for undecodable bytes."""
    return F.regexp_replace(_col(c), "�", "")


def render_path_list(paths: Column | str, style: str = "list") -> Column:
    """A path array as one CSV cell.

    ``style="list"`` gives ``['a', 'b']``: every path in single quotes, with
    ``\\`` doubled and ``'`` written as ``\\'``.  ``style="json"`` gives a JSON
    array, which is lossless for any text.
    """
    arr = _col(paths)
    if style == "json":
        return F.to_json(arr)
    if style != "list":
        raise ValueError(f"unknown path list style: {style!r}")
    quoted = F.transform(
        arr,
        lambda p: F.concat(
            F.lit("'"),
            F.replace(F.replace(p, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")),
            F.lit("'"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


# A quoted list element: single- or double-quoted text with backslash escapes.
# Possessive quantifiers keep the JVM regex engine from recursing per character.
_ELEMENT = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST = r"^\[(?:" + _ELEMENT + r"(?:, " + _ELEMENT + r")*+)?\]\z"


def parse_path_list(text: Column | str) -> Column:
    """Read the ``['a', "b's"]`` text form of a path list back into an array.

    Elements are single- or double-quoted with the escapes ``\\\\``, ``\\'``,
    ``\\"`` and ``\\n``; any other escaped character stays as written.  Text
    that is not such a list gives an empty array.
    """
    t = _col(text)
    elements = F.regexp_extract_all(t, F.lit(_ELEMENT), 0)
    unquoted = F.transform(elements, lambda e: F.substring(e, F.lit(2), F.length(e) - 2))
    decoded = F.transform(unquoted, _unescape)
    return F.when(t.rlike(_LIST), decoded).otherwise(F.array().cast("array<string>"))


def _unescape(s: Column) -> Column:
    """Resolve backslash escapes in one pass, so ``\\\\n`` stays a backslash and ``n``."""
    pieces = F.regexp_extract_all(s, F.lit(r"\\.|[^\\]+|\\$"), 0)
    resolved = F.transform(
        pieces,
        lambda x: F.when(x == F.lit("\\\\"), F.lit("\\"))
        .when(x == F.lit("\\'"), F.lit("'"))
        .when(x == F.lit('\\"'), F.lit('"'))
        .when(x == F.lit("\\n"), F.lit("\n"))
        .otherwise(x),
    )
    return F.array_join(resolved, "")
