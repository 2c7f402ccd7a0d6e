"""Column expressions for text cleaning, tokenization and text statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for URLs, tokens and non-ASCII characters.
URL_PATTERN = r"https?://\S+"
TOKEN_PATTERN = r"[A-Za-z]+"
NON_ASCII_PATTERN = r"[^\x00-\x7F]+"

# Any run of ASCII whitespace except a single space, the most common case, which needs no change.
_IRREGULAR_SPACE_PATTERN = r"\s(?:\s+|(?<! ))"

_UPPERCASE_WORD_PATTERN = (
    r"(?U)\s(?=[^a-z\s]\S)"  # the whitespace before a word of two or more characters
    r"[^\s\p{Lu}\p{Ll}\p{Lt}]*+\p{Lu}"  # whose first cased letter is uppercase
    r"[^\s\p{Ll}\p{Lt}]*+(?!\S)"  # and whose remainder has no lowercase or titlecase letters
)


def clean_text(text: Column | str) -> Column:
    """Normalize text to one line of lowercase ASCII, replacing double quotes with single quotes.

    Non-ASCII characters are removed after whitespace is collapsed, so adjacent spaces remain.
    """
    single_line = F.trim(F.regexp_replace(text, _IRREGULAR_SPACE_PATTERN, " "))
    single_quoted = F.replace(single_line, F.lit('"'), F.lit("'"))
    return F.lower(F.regexp_replace(single_quoted, NON_ASCII_PATTERN, ""))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def word_count(text: Column | str) -> Column:
    """Count space-delimited tokens, including empty ones."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def url_count(text: Column | str) -> Column:
    """Count HTTP and HTTPS URLs."""
    return F.regexp_count(text, F.lit(URL_PATTERN))


def uppercase_word_count(text: Column | str) -> Column:
    """Count uppercase words in any Unicode script, such as ``OK!``; return 0 for null."""
    count = F.regexp_count(F.concat(F.lit(" "), text), F.lit(_UPPERCASE_WORD_PATTERN))
    return F.coalesce(count, F.lit(0))


def extract_alpha_tokens(text: Column | str, max_tokens: int | None = None) -> Column:
    """Extract runs of ASCII letters, preserving case; ``max_tokens`` is the model's input limit."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    return tokens if max_tokens is None else F.slice(tokens, 1, max_tokens)
