"""Text cleaning, key formatting and masking expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty or all-blank text as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def collapse_spaces(c) -> Column:
    """Trim and replace each run of white space by a single space."""
    return F.regexp_replace(F.trim(_col(c)), r"\s+", " ")


def title_case(c) -> Column:
    """Upper-case a letter that starts a word, lower-case the rest.

    A word starts at the first character or after any character that is not a
    Unicode letter or digit, so ``anne-mari`` becomes ``Anne-Mari``. Spark's
    ``initcap`` only starts words after a space, hence the character walk.
    """
    chars = F.split(F.lower(_col(c)), "")
    walked = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^[\p{L}\p{N}]$"), F.upper(ch)
        ).otherwise(ch),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(walked, ""))


def format_key(prefix: str, c, width: int) -> Column:
    """``prefix`` followed by the value left-padded with zeros; longer values are kept whole."""
    text = _col(c).cast("string")
    padded = F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))
    return F.concat(F.lit(prefix), padded)


def short_code(*cols) -> Column:
    """First eight hex digits of the MD5 of the concatenated values, upper case; NULL propagates."""
    return F.upper(F.substring(F.md5(F.concat(*[_col(c).cast("string") for c in cols])), 1, 8))


def mask_text(c) -> Column:
    """First character, then one ``*`` per remaining character; NULL and empty stay as they are."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(x, 1, 1), F.repeat(F.lit("*"), F.greatest(F.length(x) - 1, F.lit(0)))))


def mask_email(c) -> Column:
    """``a***@domain``; ``***`` when the value is NULL, lacks ``@`` or starts with it."""
    x = _col(c)
    at = F.instr(x, "@")
    return F.when(x.isNull() | (at <= 1), F.lit("***")).otherwise(
        F.concat(F.substring(x, 1, 1), F.lit("***@"), x.substr(at + 1, F.length(x))))


def mask_phone(c) -> Column:
    """First four characters, `` *** ``, then the last two."""
    x = _col(c)
    return F.concat(F.substring(x, 1, 4), F.lit(" *** "), F.right(x, F.lit(2)))


def first_entry(map_col) -> Column:
    """Key and value of a map's first entry in document order (as parsed by ``from_json``), or NULL."""
    return F.try_element_at(F.map_entries(_col(map_col)), F.lit(1))


def split_name(full: Column) -> tuple[Column, Column]:
    """First and last name of a full name: the text before its first space, and all after it.

    A name without a space has an empty last name; hyphens don't split.
    """
    name = F.trim(full)
    first = F.substring_index(name, " ", 1)
    return first, F.ltrim(F.substring(name, F.char_length(first) + 1, F.char_length(name)))
