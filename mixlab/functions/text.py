"""Text column expressions: header keys and column-name styles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixlab.functions.numeric import col_of


# Removed from headers in this order: remarks, bracketed words, the unit of strength, punctuation, white space.
HEADER_NOISE = [r"\([^)]*\)", r"(?U)\[\w+\]", "(?i)mpa", "(?i)megapascals", "[,;.]", r"(?U)\s"]


def header_key(header) -> Column:
    """Normalised key of a raw header.

    Line breaks become spaces, parenthesised text is removed, then bracketed
    words, 'MPa', 'megapascals' (any case), commas, semicolons and full stops;
    all white space is removed and the rest lower-cased. '_', '-' and '/' stay.
    """
    key = F.translate(col_of(header), "\r\n", "  ")
    for noise in HEADER_NOISE:
        key = F.regexp_replace(key, noise, "")
    return F.lower(key)


def camel_case(name) -> Column:
    """Model naming style: 'fine_aggregate' -> 'FineAggregate', 'cEMENT' -> 'CEMENT'.

    Names with an underscore are lower-cased, split at each underscore and the
    pieces capitalised and joined; other names only get their first letter
    upper-cased.
    """
    n = col_of(name)
    pieces = F.split(F.lower(n), "_", -1)
    joined = F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )
    first_up = F.concat(F.upper(F.substring(n, 1, 1)), F.substring(n, 2, 1 << 30))
    return F.when(n.contains("_"), joined).otherwise(first_up)


def model_style(name: str) -> str:
    """``camel_case`` of one column name of a table."""
    pieces = name.lower().split("_") if "_" in name else [name]
    return "".join(p[:1].upper() + p[1:] for p in pieces)


def match_key(name) -> Column:
    """Loose form of a column name: lower-case without spaces, '_' and '-'."""
    return F.regexp_replace(F.lower(col_of(name)), r"[ _-]", "")


def clean_cell(cell) -> Column:
    """Trim a text cell, then turn each line break (LF or CR) into one space."""
    c = F.regexp_replace(col_of(cell), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(c, r"[\r\n]", " ")


def collapse_spaces(text) -> Column:
    """Trim and collapse each run of white space to one space."""
    c = F.regexp_replace(col_of(text), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(c, r"(?U)\s+", " ")
