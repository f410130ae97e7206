"""Product-name tokeniser and keyword matching.

Tokens are lower-cased. Every Han character is a token of its own, and every maximal run
of other Unicode letters or digits is one token. There is no Unicode normalisation, so a
composed and a decomposed accent give different tokens. The pattern is a Java regular
expression evaluated by ``regexp_extract_all`` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters/digits that are not Han.
TOKEN_PATTERN = r"(\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+)"


def tokens(text: Column) -> Column:
    """Tokens of ``text`` in order; an empty array for null text."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 1)
    return F.coalesce(found, F.array().cast("array<string>"))


def keyword_tokens(keyword: str) -> Column:
    """Tokens of a keyword, computed by the same expression as for names (constant-folded)."""
    return tokens(F.lit(keyword))


def has_all_tokens(text: Column, keyword: str) -> Column:
    """True when the tokens of ``text`` include every token of ``keyword``.

    A keyword without tokens matches nothing, and a null text never matches. A cheap
    substring test on the lower-cased text runs first: a token of the text is always a
    substring of it, so rows failing the substring test cannot match and skip the regex.
    """
    wanted = keyword_tokens(keyword)
    lowered = F.lower(text)
    maybe = F.forall(wanted, lambda t: F.instr(lowered, t) > 0)
    name_tokens = tokens(text)
    exact = F.forall(wanted, lambda t: F.array_contains(name_tokens, t))
    return text.isNotNull() & (F.size(wanted) > 0) & maybe & exact
