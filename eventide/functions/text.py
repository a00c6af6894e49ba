"""Space tokenization, exactly as the word-count job sees a line."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def space_tokens(line) -> Column:
    """Tokens of a line, split at every single space.

    An empty line gives one empty token; a line of spaces only gives none;
    any other line loses its trailing spaces and is split at each ' ', so
    leading or doubled spaces give empty tokens.  Tabs and other white space
    stay inside tokens; there is no case folding.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
