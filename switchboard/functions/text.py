"""Text expressions: names, blank tests and label matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, middle: Column, last: Column, second_last: Column) -> Column:
    """Upper-case full name: the four parts joined by single spaces, as stored.

    An empty part leaves two adjacent spaces and any NULL part makes the whole
    name NULL (``concat``, not ``concat_ws``).
    """
    space = F.lit(" ")
    return F.upper(F.concat(first, space, middle, space, last, space, second_last))


def person_name(prefix: str = "") -> Column:
    """``full_name`` over a candidates row's name columns (optionally prefixed)."""
    return full_name(F.col(f"{prefix}first_name"), F.col(f"{prefix}middle_name"),
                     F.col(f"{prefix}last_name"), F.col(f"{prefix}second_last_name"))


def is_non_blank(c: Column) -> Column:
    """Not NULL and not empty once leading and trailing space characters are removed.

    Only the space character is trimmed, so a tab or a padded number qualifies.
    """
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def folded(c: Column) -> Column:
    """The value under a case- and accent-insensitive collation, for label matching."""
    return F.collate(c, "UNICODE_CI_AI")


def label_is(c: Column, label: str) -> Column:
    """``c`` equals ``label`` ignoring case and accents; NULL when ``c`` is NULL."""
    return folded(c) == F.lit(label)
