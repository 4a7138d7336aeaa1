"""Column expressions for cleaning raw review and catalogue text.

Every function maps Column -> Column with built-in Spark expressions only, so it stays
inside whole-stage code generation.  Null in gives null out unless a docstring says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
# Written out so the no-break space and other Unicode spaces are never touched.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
TAG = "<[^>]+>"
PRODUCT_ID = "B0[0-9A-Z]{8}"

# Spark's default English stop words (StopWordsRemover.loadDefaultStopWords("english")), 181 words.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

# Extra words the keyphrase counts ignore (alphabetical, 27 words).  The two with an
# apostrophe never match, because apostrophes are removed before matching.
KEYPHRASE_EXTRA_STOP_WORDS = [
    "amazon", "back", "bad", "bought", "didn't", "does", "don't", "even", "get", "good", "great",
    "just", "like", "make", "much", "one", "product", "purchase", "really", "review", "thing",
    "time", "use", "well", "will", "work", "works",
]

# The sentiment job's pros/cons ignore the keyphrase words plus these two.
SENTIMENT_PROS_CONS_EXTRA = ["price", "would"]

# Extra stop words of the sentiment classifier's tokens (7 words).
CLASSIFIER_EXTRA_STOP_WORDS = ["amazon", "bought", "item", "one", "product", "purchased", "review"]

# Probe words of the synonym demo (8 words).
DEMO_SYNONYM_TERMS = ["battery", "screen", "price", "broken", "sound", "amazon", "quality", "expensive"]


def _replace(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def collapse_whitespace(c: Column) -> Column:
    """Every run of ASCII white space becomes one space, then the ends are trimmed."""
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def clean_review_text(c: Column) -> Column:
    """Tags and ``&nbsp;`` to spaces; decode ``&amp; &quot; &lt; &gt;`` in that order; collapse; trim.

    A ``&lt;`` produced by decoding ``&amp;lt;`` is decoded too, because ``&lt;`` is handled
    after ``&amp;``.
    """
    x = F.regexp_replace(c, TAG, " ")
    x = _replace(x, "&nbsp;", " ")
    x = _replace(x, "&amp;", "&")
    x = _replace(x, "&quot;", '"')
    x = _replace(x, "&lt;", "<")
    x = _replace(x, "&gt;", ">")
    return collapse_whitespace(x)


def clean_title(c: Column) -> Column:
    """As ``clean_review_text`` but ``&lt;`` and ``&gt;`` stay encoded."""
    x = F.regexp_replace(c, TAG, " ")
    x = _replace(x, "&nbsp;", " ")
    x = _replace(x, "&amp;", "&")
    x = _replace(x, "&quot;", '"')
    return collapse_whitespace(x)


def clean_category(c: Column) -> Column:
    """Decodes ``&amp;`` only."""
    return _replace(c, "&amp;", "&")


def strip_tags(c: Column) -> Column:
    """Deletes tags without inserting a space (spec tables: ``<td>RAM</td><td>8</td>`` -> ``RAM8``)."""
    return F.regexp_replace(c, TAG, "")


def clean_rank(c: Column) -> Column:
    """Deletes the characters ``[ ] " >``; no number is parsed."""
    return F.translate(c, '[]">', "")


def extract_product_ids(c: Column) -> Column:
    """Every ``B0`` + 8 of ``[0-9A-Z]`` match, left to right, repeats kept; ``[]`` when none."""
    return F.regexp_extract_all(c, F.lit(PRODUCT_ID), 0)


def clean_descriptions(c: Column) -> Column:
    """Per element: tags and ``&nbsp;`` to spaces, collapse, trim; empty and null elements stay."""
    return F.transform(c, lambda x: collapse_whitespace(_replace(F.regexp_replace(x, TAG, " "), "&nbsp;", " ")))


def parse_votes(c: Column) -> Column:
    """Helpful votes: commas removed, read as an integer; a decimal keeps its integer part.

    Surrounding white space is ignored and a sign is allowed.  Null, empty or unreadable
    text gives 0 (never null).
    """
    s = F.regexp_replace(c, ",", "")
    whole = F.regexp_extract(s, "^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$", 1)
    return F.coalesce(F.when(whole != "", whole.try_cast("int")), F.lit(0)).cast("int")


NUMBER = "^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def parse_price(c: Column) -> Column:
    """Price text to double: every ``$`` removed; empty, ranges, commas and text give null."""
    s = _replace(c, "$", "")
    return F.when(s.rlike(NUMBER), s.try_cast("double"))


def epoch_to_date(c: Column) -> Column:
    """Epoch seconds to their UTC calendar date, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(c.cast("double") / 86400).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return epoch_to_date(F.unix_timestamp(ts))


def letters_only(c: Column, mode: str) -> Column:
    """Normalise text to letters and spaces.

    * ``"delete"``: characters outside ``a-zA-Z`` and space are deleted (``didn't`` -> ``didnt``,
      words joined by a no-break space fuse), then lower-cased.
    * ``"space"``: lower-cased, other characters become spaces, trimmed.
    * ``"space_untrimmed"``: as ``"space"`` without the trim.
    """
    if mode == "delete":
        return F.lower(F.regexp_replace(c, "[^a-zA-Z ]", ""))
    spaced = F.regexp_replace(F.lower(c), "[^a-z ]", " ")
    if mode == "space":
        return F.trim(spaced)
    if mode == "space_untrimmed":
        return spaced
    raise ValueError(f"unknown mode {mode!r}")


def clamp_rating(c: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Bound a predicted rating to ``[lo, hi]``; null stays null."""
    x = c.cast("double")
    return F.when(x.isNull(), None).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def display_title(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))
