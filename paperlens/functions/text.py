"""Column -> Column text expressions.

Every function here is a pure Catalyst expression (regular expressions,
``split``, higher-order array functions), so it runs inside the JVM next to
the Parquet reader, with no Python worker on the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list, as returned by
# pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english"): 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# Field labels the crawler leaves at the front of listing values.
TITLE_LABEL = "Title: "
AUTHORS_LABEL = "Authors: "
SUBJECTS_LABEL = "Subjects: "
ABSTRACT_LABELS = ("Abstract : ", "Abstract\r: ")
MISSING_TITLE = "Title not found"

# Java regular expressions. (?U) makes \s match Unicode white space
# (no-break space included); without it \s and \p{Punct} are ASCII only.
UNICODE_SPACE_RUN = r"(?U)\s+"
ASCII_PUNCT_OR_SPACE_RUN = r"[\p{Punct}\s]+"
NOT_LETTER_OR_SPACE = r"(?U)[^a-zA-Z\s]"
# A word: letters or digits, possibly joined through one inner '-', "'" or '.'.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:[-'.][\p{L}\p{N}]+)*"
# A TF-IDF term: two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Sequence-model tokens: ASCII punctuation except the apostrophe, tab and newline
# become separators; the text is then split on single spaces.
SEQUENCE_FILTER = r"[!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_all(c: Column | str, *texts: str) -> Column:
    """Delete every occurrence of each literal text, anywhere in the value."""
    out = _col(c)
    for text in texts:
        out = F.replace(out, F.lit(text), F.lit(""))
    return out


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines included (``trim`` keeps them)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_key(c: Column | str) -> Column:
    """Normalized title used to match papers: labels removed, trimmed;
    null, empty and the crawler's 'Title not found' give null."""
    t = strip_space(remove_all(c, TITLE_LABEL))
    return F.when((t == "") | (t == MISSING_TITLE), F.lit(None).cast("string")).otherwise(t)


def first_date_segment(c: Column | str) -> Column:
    """The text before the first ';', trimmed. No date is parsed."""
    return strip_space(F.substring_index(_col(c), ";", 1))


def year_from_path(c: Column | str) -> Column:
    """Integer value of the first path segment made of exactly four ASCII digits."""
    y = F.regexp_extract(_col(c), r"/([0-9]{4})/", 1)
    return F.when(y != "", y.cast("int"))


def folder_of(c: Column | str) -> Column:
    """A path up to, not including, its last '/'."""
    return F.regexp_extract(_col(c), r"^(.*)/[^/]*$", 1)


def normalize_text(c: Column | str) -> Column:
    """Lower-case and turn carriage returns into spaces."""
    return F.regexp_replace(F.lower(_col(c)), "\r", " ")


def letters_only(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or white space."""
    return F.regexp_replace(_col(c), NOT_LETTER_OR_SPACE, "")


def split_words(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.array_remove(F.split(_col(c), UNICODE_SPACE_RUN), "")


def tokenize(c: Column | str) -> Column:
    """Lower-case, split on runs of ASCII punctuation or white space, drop empty tokens."""
    return F.array_remove(F.split(F.lower(_col(c)), ASCII_PUNCT_OR_SPACE_RUN), "")


def remove_stop_words(tokens: Column | str, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, ignoring case; order and repeats of the rest are kept."""
    stop = sorted({w.lower() for w in words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def word_tokens(c: Column | str) -> Column:
    """Words: runs of letters or digits joined through single inner '-', "'" or '.'."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def long_words(c: Column | str, min_len: int = 3) -> Column:
    """White-space words of at least ``min_len`` characters, lower-cased."""
    return F.filter(split_words(F.lower(_col(c))), lambda w: F.length(w) >= min_len)


def ngrams(tokens: Column | str, n: int, sep: str = "_") -> Column:
    """Sliding n-grams of an array, joined by ``sep``; shorter arrays give []."""
    t = _col(tokens)
    grams = F.transform(
        F.sequence(F.lit(1), F.size(t) - (n - 1)),
        lambda i: F.array_join(F.slice(t, i, n), sep),
    )
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def clean_for_embedding(c: Column | str, words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Per white-space word: non-letters become spaces, lower-case, drop it if it is
    then a stop word; the rest joined by single spaces ('so fast so.' -> 'fast so ')."""
    stop = sorted(set(words))
    # Whole-text regular expressions instead of one per word: white-space runs
    # become a separator mark first, so the words keep their own boundaries.
    marked = F.regexp_replace(strip_space(c), UNICODE_SPACE_RUN, "\u0001")
    letters = F.lower(F.regexp_replace(marked, "[^a-zA-Z\u0001]", " "))
    cleaned = F.filter(F.split(letters, "\u0001"), lambda w: ~w.isin(stop))
    return F.when(F.length(strip_space(c)) == 0, F.lit("")).otherwise(F.array_join(cleaned, " "))


def combine_text(*cols: Column | str, sep: str = "  ") -> Column:
    """One search text from several fields; null fields are skipped."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def sentences(c: Column | str) -> Column:
    """Split on the literal '. ', trim each piece and drop the empty ones."""
    pieces = F.transform(F.split(_col(c), r"\. "), lambda p: strip_space(p))
    return F.filter(pieces, lambda p: p != "")


def keyword_keys(c: Column | str) -> Column:
    """A paper's keywords de-duplicated in order, spaces in a phrase becoming '_'."""
    return F.array_distinct(F.transform(_col(c), lambda k: F.replace(k, F.lit(" "), F.lit("_"))))


def keyword_label(c: Column | str) -> Column:
    """Display form of a keyword: runs of '_' and white space become one space, trimmed."""
    return strip_space(F.regexp_replace(_col(c), r"(?U)[_\s]+", " "))


def tfidf_terms(c: Column | str) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)


def sequence_tokens(c: Column | str) -> Column:
    """Tokens for sequence models: lower-case; ASCII punctuation other than the
    apostrophe, tabs and newlines become spaces; split on single spaces."""
    spaced = F.regexp_replace(F.lower(_col(c)), SEQUENCE_FILTER, " ")
    return F.array_remove(F.split(spaced, " "), "")


def author_names(c: Column | str) -> Column:
    """Author names of a flat authors value: label removed, split on ',', trimmed, empty dropped."""
    names = F.transform(F.split(remove_all(c, AUTHORS_LABEL), ","), lambda n: strip_space(n))
    return F.filter(names, lambda n: n != "")
