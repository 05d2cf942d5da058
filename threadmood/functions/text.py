"""Column expressions for raw and normalised comment text.

Regex character classes list every character explicitly. Java compiles such a class to one bit set,
but a class of ranges to a chain of predicates that runs many times slower on a busy executor.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from threadmood.functions.arrays import let

# Unicode White_Space and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation preserved by normalisation.
PUNCTUATION = "!?.,"

# Cell values that CSV exports use for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Maps every character whose Unicode lowercase form contains a letter in a-z to that letter.
_UPPERCASE_LETTERS = (
    ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE_LETTERS = ascii_lowercase + "ik"

_WORD_CHARACTERS = ascii_lowercase + digits


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and exact matches of a null token with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def tokenize(text: Column) -> Column:
    """Lowercase the text and split on whitespace, keeping only a-z, digits and ``PUNCTUATION``."""
    lowercased = translate(
        text,
        _UPPERCASE_LETTERS + WHITE_SPACE,
        _LOWERCASE_LETTERS + " " * len(WHITE_SPACE),
    )
    cleaned = regexp_replace(lowercased, f"[^{_WORD_CHARACTERS}{PUNCTUATION} ]+", "")
    return array_remove(split(cleaned, " "), "")


def words(normalised: Column, min_length: int = 2) -> Column:
    """Extract words (a-z and digits) of at least ``min_length`` characters from normalised text."""
    return regexp_extract_all(
        normalised, lit(f"[{_WORD_CHARACTERS}]{{{min_length},}}"), 0
    )


def terms(normalised: Column, min_n: int, max_n: int) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` words, each joined by spaces."""

    def build_ngrams(tokens: Column, n: int) -> Column:
        if n == 1:
            return tokens
        last_words = F.slice(tokens, n, size(tokens))
        return transform(
            last_words,
            lambda last, start: concat_ws(
                " ", *(tokens[start + i] for i in range(n - 1)), last
            ),
        )

    lengths = range(min_n, max_n + 1)
    return let(
        words(normalised),
        lambda tokens: concat(*(build_ngrams(tokens, n) for n in lengths)),
    )


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in a raw comment, as displayed in a browser.

    To match browsers, U+FEFF is treated as whitespace and U+0085 as an ordinary character.
    Null text has a count of 0.
    """
    display_text = replace(
        replace(text, lit("\ufeff"), lit(" ")), lit("\x85"), lit("x")
    )
    count = regexp_count(coalesce(display_text, lit("")), lit(r"\P{IsWhite_Space}+"))
    return count.cast("bigint")


def digest(text: Column) -> Column:
    """Return the text's SHA-256 digest, a compact key for shuffles that only need equality."""
    return unhex(sha2(text, 256))
