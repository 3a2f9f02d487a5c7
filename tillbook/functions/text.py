"""String normalisation for IDs, labels and words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def label(column: Column | str) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null. Tabs and case are preserved."""
    return F.nullif(F.trim(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, for case-insensitive matching against English words.

    ``lower`` would also work, but takes seconds to load Unicode tables on every new executor.
    """
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def title_case(text: Column) -> Column:
    """Capitalise each alphanumeric token: ``non-binary`` becomes ``Non-Binary``.

    Spark's ``initcap`` only treats spaces as word boundaries.
    """

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(_WORD_PATTERN), word).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(f"{_WORD_PATTERN}|{_SEPARATOR_PATTERN}"), 0
    )
    return F.array_join(F.transform(tokens, capitalise), "")


def fail_if_null(parsed: Column, raw_text: Column, message: str) -> Column:
    """Return the parsed value, or fail the job with the message and the raw text if it is null."""
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"{message}: "), raw_text)))
