"""HTML column expressions: landed pages, anchors, titles and storage keys.

Pages are scanned with Java regular expressions inside Spark, so link
extraction stays in the JVM and runs in whole-stage code over the page
table.  The rules follow HTML tokenisation closely enough for crawled
pages: comments and the content of ``<script>``/``<style>`` are ignored,
tag and attribute names match in any case, attribute values may be
double-quoted, single-quoted or unquoted, and an anchor's first ``href``
attribute counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and raw-text elements, removed before looking for anchors.  An
# unterminated one runs to the end of the page.
HIDDEN_RE = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\z)"

# An <a> start tag.  A quote only opens a value right after '=', so a '>'
# inside a quoted value does not end the tag.
ANCHOR_RE = r"""(?i)<a(?=[\s/>])(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""

# The first href attribute of a start tag, walking attribute by attribute so
# that text inside other attributes' values is never mistaken for one.
# An attribute may follow a closing quote without white space.
HREF_RE = (r"""(?i)^<a(?:(?:[\s/]+|(?<=["']))(?!href\s*=)[^\s"'>/=]+"""
           r"""(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?)*+"""
           r"""(?:[\s/]+|(?<=["']))href\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""")

# The page title: text between the first <title ...> and the next </title>.
TITLE_RE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title>"

# Character references decoded in link targets, '&amp;' last so that
# '&amp;lt;' decodes to '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def landed(status: str = "status", html: str = "html") -> Column:
    """A fetch that succeeded: HTTP 200 and a non-empty page."""
    return (F.col(status) == 200) & F.col(html).isNotNull() & (F.col(html) != "")


def decode_entities(value: Column) -> Column:
    for ref, char in ENTITIES:
        value = F.replace(value, F.lit(ref), F.lit(char))
    return value


def _unquote(value: Column) -> Column:
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(value)


def _href_of_tag(tag: Column) -> Column:
    raw = F.regexp_extract(tag, HREF_RE, 1)
    return F.when(tag.rlike(HREF_RE), decode_entities(_unquote(raw)))


def anchor_hrefs(html: Column) -> Column:
    """Array of the decoded href values of a page's anchors, in document order.

    Anchors without an href are left out; an empty href is kept as ''.
    """
    visible = F.regexp_replace(html, F.lit(HIDDEN_RE), F.lit(" "))
    return hrefs_of_tags(F.regexp_extract_all(visible, F.lit(ANCHOR_RE), 0))


def hrefs_of_tags(tags: Column) -> Column:
    """The decoded href values of an array of anchor start tags; those without one are left out."""
    return F.filter(F.transform(tags, _href_of_tag), lambda h: h.isNotNull())


def page_title(html: Column) -> Column:
    """Raw title text (not trimmed, entities kept), or null when there is none."""
    return F.when(html.rlike(TITLE_RE), F.regexp_extract(html, TITLE_RE, 1))


def last_segment(url: Column) -> Column:
    """Text after the last '/', query string included: the page store's file name."""
    return F.substring_index(url, "/", -1)
