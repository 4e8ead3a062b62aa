"""Column expressions for text keys, whole-word matching and name normalisation.

All functions return native Spark ``Column`` expressions so they stay inside
whole-stage code generation and can be pushed through projections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.vocab import ASSET_ALIASES, ASSET_LABELS, LEGAL_WORDS, TOPIC_TERMS

# A term is a whole word when bounded by the text's ends or by characters other
# than ASCII letters, digits and underscore.
_LEFT = "(?<![a-z0-9_])"
_RIGHT = "(?![a-z0-9_])"

# White space collapsed by text keys: space, tab, newline, carriage return, no-break space.
_WS_RUN = "[ \\t\\n\\r\\u00a0]+"


def whole_word_pattern(alternation: str) -> str:
    """Wrap a regex alternation so it only matches whole words."""
    return f"{_LEFT}(?:{alternation}){_RIGHT}"


ASSET_ALTERNATION = "|".join(f"(?:{ASSET_ALIASES[label]})" for label in ASSET_LABELS)
TOPIC_ALTERNATION = "|".join(TOPIC_TERMS)
RELEVANCE_PATTERN = whole_word_pattern(f"{ASSET_ALTERNATION}|{TOPIC_ALTERNATION}")
ASSET_PATTERN = whole_word_pattern(ASSET_ALTERNATION)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_relevant_by_rules(text: str | Column) -> Column:
    """1 when the lower-cased text holds an asset alias or topic word, else 0; NULL stays NULL."""
    lowered = F.lower(col_(text))
    return F.when(lowered.isNull(), F.lit(None).cast("int")).otherwise(
        lowered.rlike(RELEVANCE_PATTERN).cast("int")
    )


def first_asset_label(text: str | Column) -> Column:
    """Label of the leftmost whole-word asset alias, or 'None' when there is none."""
    matched = F.regexp_extract(F.lower(col_(text)), ASSET_PATTERN, 0)
    expr = F.when(matched == "", F.lit("None"))
    for label in ASSET_LABELS:
        expr = expr.when(matched.rlike(f"^(?:{ASSET_ALIASES[label]})$"), F.lit(label))
    return expr.otherwise(F.lit("None"))


def text_key(text: str | Column) -> Column:
    """Headline grouping key: white-space runs to one space, trimmed, lower-cased; '' becomes NULL."""
    key = F.lower(F.trim(F.regexp_replace(col_(text), _WS_RUN, " ")))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def normalise_name(name: str | Column) -> Column:
    """Lower-case, non-alphanumeric runs to one space, trimmed; NULL when nothing is left."""
    norm = F.trim(F.regexp_replace(F.lower(col_(name)), "[^a-z0-9]+", " "))
    return F.when(norm == "", F.lit(None).cast("string")).otherwise(norm)


def collapse_name(name: str | Column) -> Column:
    """Member-name key: trimmed, inner white-space runs collapsed, lower-cased; blank is NULL."""
    key = F.lower(F.trim(F.regexp_replace(col_(name), "\\s+", " ")))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def is_blank(text: str | Column) -> Column:
    """True for NULL or text holding only white space (including no-break spaces)."""
    c = col_(text)
    return c.isNull() | c.rlike("^[\\s\\u00a0]*$")


def strip_ws(text: str | Column) -> Column:
    """Remove surrounding white space of any kind (trim() only removes spaces)."""
    return F.regexp_replace(col_(text), "^[\\s\\u00a0]+|[\\s\\u00a0]+$", "")


def asset_key(asset: str | Column) -> Column:
    """Map a position's asset spelling onto the news label it means, else NULL.

    Surrounding white space is removed, spaces and slashes become underscores and
    the result is compared case-insensitively with the eight labels.
    """
    k = F.lower(F.translate(strip_ws(asset), " /", "__"))
    expr = None
    for label in ASSET_LABELS:
        cond = k == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def legal_word_array() -> Column:
    return F.array(*[F.lit(w) for w in LEGAL_WORDS])


def name_words(norm: str | Column) -> Column:
    """Space-separated words of a normalised name; empty array for NULL."""
    c = col_(norm)
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(F.split(c, " "))


def core_words(words: str | Column) -> Column:
    """Words with all trailing legal-form words removed."""
    w = col_(words)
    legal = legal_word_array()
    last_kept = F.aggregate(
        F.transform(w, lambda x, i: F.when(~F.array_contains(legal, x), i + 1).otherwise(0)),
        F.lit(0),
        lambda acc, x: F.greatest(acc, x),
    )
    return F.filter(w, lambda x, i: i < last_kept)
