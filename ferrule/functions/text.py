"""Column helpers for free text: keys, blanks, wildcard matching, HTML text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escape character that never occurs in user text, so '%' and '_' typed by a user act
# as wildcards and a backslash stays a literal character.
NO_ESCAPE = "\u0001"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (blanks, tabs, line breaks) at both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def lookup_key(c: Column | str) -> Column:
    """Dictionary key of a user value: lower-cased and stripped."""
    return F.lower(strip_ws(c))


def is_absent(c: Column | str) -> Column:
    """A facet that adds no condition: NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def first_present(*cols: Column | str) -> Column:
    """First value that is neither NULL nor ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def ilike(value: Column | str, pattern: Column) -> Column:
    """Case-insensitive LIKE where '%' and '_' in the pattern are wildcards."""
    return F.ilike(col(value), pattern, F.lit(NO_ESCAPE))


def has_wildcard(text: Column | str) -> Column:
    return F.contains(col(text), F.lit("%")) | F.contains(col(text), F.lit("_"))


def ilike_around(value: Column | str, text: Column | str, anywhere: bool = True) -> Column:
    """``value ILIKE '%text%'`` (or ``'text%'`` when ``anywhere`` is False).

    A pattern built from a column is compiled to a regex for every row; when the text
    holds no wildcard the same test is a plain lower-cased contains / starts-with, so the
    regex is only built for texts that carry '%' or '_'.
    """
    pattern = F.concat(F.lit("%"), col(text), F.lit("%")) if anywhere else F.concat(col(text), F.lit("%"))
    lv, lt = F.lower(col(value)), F.lower(col(text))
    literal = F.contains(lv, lt) if anywhere else F.startswith(lv, lt)
    return F.when(has_wildcard(text), ilike(value, pattern)).otherwise(literal)


def contains_ci(haystack: Column | str, needle: Column | str) -> Column:
    """Literal case-insensitive containment (no wildcards)."""
    return F.contains(F.lower(col(haystack)), F.lower(col(needle)))


def remove_quotes(c: Column | str) -> Column:
    return F.translate(col(c), "\"'", "")


def decode_entities(c: Column | str, apostrophe: bool = True) -> Column:
    """Decode the HTML entities &lt; &gt; &quot; &#39; and, last, &amp; (named ones in
    any case, as HTML allows)."""
    out = col(c)
    out = F.regexp_replace(out, "(?i)&lt;", "<")
    out = F.regexp_replace(out, "(?i)&gt;", ">")
    out = F.regexp_replace(out, "(?i)&quot;", '"')
    if apostrophe:
        out = F.replace(out, F.lit("&#39;"), F.lit("'"))
    return F.regexp_replace(out, "(?i)&amp;", "&")


def strip_tags(c: Column | str) -> Column:
    """Remove markup tags, adding no separator."""
    return F.regexp_replace(col(c), r"<[^>]*>", "")


def page_text(html: Column | str) -> Column:
    """Visible text of a page: script and style bodies dropped, tags removed, entities decoded."""
    no_code = F.regexp_replace(col(html), r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "")
    return decode_entities(strip_tags(no_code))


def first_element_text(html: Column | str, tag: str) -> Column:
    """Inner text of the first <tag>...</tag>, any case, tags removed, entities decoded,
    stripped; NULL when absent or empty."""
    inner = F.regexp_extract(col(html), rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>", 1)
    text = strip_ws(decode_entities(strip_tags(inner)))
    return blank_to_null(text)


def regex_first(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First regex group, NULL when there is no match or the group is empty."""
    return blank_to_null(F.regexp_extract(col(c), pattern, group))


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that yields NULL instead of failing (ANSI mode stays on elsewhere)."""
    return col(c).try_cast(to)


# ISO-8601 date-time: 'T' or space, optional fraction, optional 'Z' or numeric offset.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def parse_iso_timestamp(c: Column | str) -> Column:
    """UTC timestamp of ISO-8601 text; anything else gives NULL."""
    text = col(c)
    return F.when(text.rlike(ISO_TIMESTAMP), try_cast(text, "timestamp"))


def element_inner(html: Column | str, tag: str) -> Column:
    """Markup inside the first <tag>...</tag> (any case); NULL when there is none."""
    pattern = rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"
    return F.when(col(html).rlike(pattern), F.regexp_extract(col(html), pattern, 1))
