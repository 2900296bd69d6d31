"""Text tidying expressions.

All of these are built from Spark's native string functions so they stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import ColumnOrName, to_col

# The white space that is collapsed: space, tab, line feed, vertical tab,
# form feed and carriage return.  A non-breaking space is deliberately absent.
WHITESPACE_RUN = "[ \\t\\n\\u000B\\f\\r]+"

# Strings made only of these characters take the fast initcap path.
_ASCII_ONLY = "^[\\x00-\\x7F]*$"


def squeeze_whitespace(col: ColumnOrName) -> Column:
    """Cut U+0020 spaces from both ends, then collapse white space runs to one space.

    Only spaces are cut at the ends, so an edge tab or newline leaves an edge
    space: ``"\\ta  b\\t"`` becomes ``" a b "``.  Null stays null.
    """
    return F.regexp_replace(F.trim(to_col(col)), WHITESPACE_RUN, " ")


def _upper_first(word: Column) -> Column:
    """Upper-case the first character of ``word`` when it maps to one character.

    Characters whose upper case is longer than one character (such as ``ß``)
    are kept as they are, which is the single-character case map.
    """
    head = F.substring(word, 1, 1)
    upper_head = F.upper(head)
    head = F.when(F.length(upper_head) == 1, upper_head).otherwise(head)
    return F.concat(head, F.substring(word, 2, 2147483647))


def title_case(col: ColumnOrName) -> Column:
    """Squeeze white space, lower-case, then upper-case the first letter of each word.

    Only a space starts a word, so hyphens and apostrophes do not:
    ``"AB-CD o'NEIL"`` becomes ``"Ab-cd O'neil"``.  Lower-casing uses the full
    Unicode map (``İ`` becomes ``i`` and a combining dot); the initial letter
    uses the single-character map, so a word-initial ``ß`` stays ``ß``.  Plain
    ASCII text, the common case, takes Spark's ``initcap`` directly; other text
    is split on spaces and rebuilt word by word.
    """
    raw = to_col(col)
    lowered = F.lower(squeeze_whitespace(raw))
    # Lower-casing never makes or removes white space, so squeezing after it is
    # the same text; spelling the word-by-word branch that way keeps Spark from
    # hoisting a shared input and evaluating that branch for every row.
    words = F.split(squeeze_whitespace(F.lower(raw)), " ", -1)
    by_word = F.array_join(F.transform(words, _upper_first), " ")
    # The test looks at the raw text: ASCII stays ASCII through squeezing and
    # lower-casing, and the word-by-word path is right for any text.
    return F.when(raw.rlike(_ASCII_ONLY), F.initcap(lowered)).otherwise(by_word)


def upper_case(col: ColumnOrName) -> Column:
    """Squeeze white space, then upper-case with the full Unicode map (``ß`` becomes ``SS``)."""
    return F.upper(squeeze_whitespace(col))


def label_or_default(col: ColumnOrName, default: str, style=title_case) -> Column:
    """Tidy a label with ``style``; only a null label takes ``default``.

    A label of spaces becomes the empty string, not the default.
    """
    return F.coalesce(style(col), F.lit(default))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Join first and last name with one space, skipping null parts.

    Two null parts give the empty string, never null; an empty part keeps its
    place, so ``("", "Oakley")`` gives ``" Oakley"``.
    """
    return F.concat_ws(" ", to_col(first), to_col(last))
