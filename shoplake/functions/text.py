"""Search tokens, keyword matching and highlighting, as column expressions.

A token is one Han character, or a maximal run of other Unicode letters or digits, taken from
the lower-cased text; everything else separates tokens. Full-width letters stay distinct from
ASCII ones. Query texts are literals, so Catalyst folds their tokens and patterns to constants
once per query, and the per-row work stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# one Han character, or a run of letters and digits that are not Han
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
# a letter or digit that would extend a non-Han token
WORD_CHAR = r"[\p{L}\p{N}&&[^\p{IsHan}]]"


def tokenize(text: Column) -> Column:
    """ARRAY<STRING> of the tokens of ``text`` in order, repeats kept; empty when there are none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def query_tokens(text: str) -> Column:
    """Distinct tokens of a query text, as a foldable constant column."""
    return F.array_distinct(tokenize(F.lit(text)))


def contains_all(tokens: Column, query: Column) -> Column:
    """Every query token occurs in ``tokens``, in any order; a query without tokens matches nothing."""
    return (F.size(query) > 0) & F.forall(query, lambda q: F.array_contains(tokens, q))


def contains_any(tokens: Column, query: Column) -> Column:
    """At least one query token occurs in ``tokens``."""
    return F.arrays_overlap(tokens, query) & (F.size(query) > 0)


def term_count(tokens: Column, term: Column) -> Column:
    """How often ``term`` occurs in ``tokens``."""
    return F.size(F.filter(tokens, lambda t: t == term))


def highlight(text: Column, query: Column) -> Column:
    """Wrap every token of ``text`` equal to a query token in <em> and </em>.

    Original characters are kept; matching is case-insensitive, as tokens are lower-cased.
    A Han query token wraps each occurrence of that character; other tokens only wrap whole
    runs of letters and digits. Tokens hold only letters and digits, so they need no escaping.
    """
    han = F.filter(query, lambda t: t.rlike(r"^\p{IsHan}$"))
    words = F.filter(query, lambda t: ~t.rlike(r"^\p{IsHan}$"))
    word_alt = F.concat(F.lit(f"(?<!{WORD_CHAR})(?:"), F.array_join(words, "|"), F.lit(f")(?!{WORD_CHAR})"))
    han_alt = F.concat(F.lit("(?:"), F.array_join(han, "|"), F.lit(")"))
    pattern = F.concat_ws("", F.lit("(?iu)"), F.when(F.size(words) > 0, word_alt),
                          F.when((F.size(words) > 0) & (F.size(han) > 0), F.lit("|")),
                          F.when(F.size(han) > 0, han_alt))
    return F.when(F.size(query) > 0, F.regexp_replace(text, pattern, F.lit("<em>$0</em>"))).otherwise(text)
