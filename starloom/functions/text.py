"""Text and list columns, all as JVM-side expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force an array-text element into double quotes.
_NEEDS_QUOTES = r'^$|[ ,{}"\\]'
# Characters of the whitespace runs that separate tokens.
WHITESPACE_RUN = r"[ \t\n\r\f\u000B]+"
# Search-term stop words used by default.
DEFAULT_STOP_WORDS = (
    "a", "an", "and", "the", "of", "in", "to", "who", "must", "for", "with", "by", "on", "at",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_as_number(c: Column | str) -> Column:
    """A text identifier as BIGINT; NULL when empty or not an integer."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(c).try_cast("bigint"))


def array_to_text(arr: Column | str) -> Column:
    """Render a list as ``{a,"b c"}`` text; ``{}`` when empty, NULL when NULL.

    An element is double-quoted when it is empty or contains a space, comma,
    brace, double quote or backslash; quotes and backslashes inside are
    escaped with a backslash.  A NULL element is written ``NULL``.
    """
    def render(e: Column) -> Column:
        escaped = F.regexp_replace(F.regexp_replace(e, r"\\", r"\\\\"), '"', r'\\"')
        return (
            F.when(e.isNull(), F.lit("NULL"))
            .when(e.rlike(_NEEDS_QUOTES), F.concat(F.lit('"'), escaped, F.lit('"')))
            .otherwise(e)
        )

    arr = _col(arr)
    return F.when(
        arr.isNotNull(),
        F.concat(F.lit("{"), F.array_join(F.transform(arr, render), ","), F.lit("}")),
    )


# A comma outside double quotes (followed by an even number of unescaped quotes).
_TOP_LEVEL_COMMA = r',(?=(?:(?:[^"\\]|\\.)*"(?:[^"\\]|\\.)*")*(?:[^"\\]|\\.)*$)'


def text_to_array(txt: Column | str) -> Column:
    """Parse ``{a,"b c"}`` list text back into an array of strings.

    ``{}`` gives an empty list, NULL stays NULL, quoted elements lose their
    quotes and escapes.  Inverse of :func:`array_to_text` for non-NULL
    elements.
    """
    txt = _col(txt)
    inner = F.regexp_replace(F.regexp_replace(txt, r"^\{", ""), r"\}$", "")

    def unquote(e: Column) -> Column:
        body = F.regexp_extract(e, r'^"(.*)"$', 1)
        return F.when(
            e.rlike(r'^".*"$'), F.regexp_replace(body, r"\\(.)", "$1")
        ).otherwise(e)

    parts = F.transform(F.split(inner, _TOP_LEVEL_COMMA, -1), unquote)
    return F.when(txt.isNull(), F.lit(None)).when(
        inner == "", F.array().cast("array<string>")
    ).otherwise(parts)


def capitalize_word(c: Column | str) -> Column:
    """Upper-case the first character, lower-case the rest."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def search_terms(
    title: Column | str,
    description: Column | str,
    stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
) -> Column:
    """Distinct, sorted lower-case letter/digit runs of title and description."""
    text = F.lower(F.concat(_col(title), F.lit(" "), F.coalesce(_col(description), F.lit(""))))
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))]).cast("array<string>")
    return F.array_sort(F.array_except(runs, stops))


def whitespace_pieces(c: Column | str) -> Column:
    """Split text at every maximal whitespace run; empty edge pieces stay."""
    return F.split(_col(c), WHITESPACE_RUN, -1)


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row, however often and wherever ``use`` refers to it.

    A column that is used inside a function on array elements may otherwise be computed again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
