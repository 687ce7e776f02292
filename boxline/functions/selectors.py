"""Parts of pages chosen by a simple CSS selector: an element's inner HTML, or the anchors inside elements.

Supports descendant chains of compound selectors made of an optional tag
name, an optional ``#id`` and any number of ``.class`` parts, such as
``#content .filter`` or ``div#all_schedule``.  Pages are tokenised with the
standard library's ``html.parser`` one page at a time; unclosed elements end
where an enclosing element ends, as browsers do.

The functions run without Arrow: its batches of up to 10,000 rows would hold as many
whole pages in a Python worker at once, the plain ones hold a hundred.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from .html import hrefs_of_tags

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}

_COMPOUND = re.compile(r"^(?P<tag>[a-zA-Z][\w-]*)?(?P<rest>(?:[#.][\w-]+)*)$")


def parse_selector(selector: str) -> list[tuple[str | None, str | None, frozenset]]:
    """Split a selector into (tag, id, classes) steps, outermost first."""
    steps = []
    for part in selector.split():
        m = _COMPOUND.match(part)
        if not m:
            raise ValueError(f"unsupported selector part: {part!r}")
        tag = m.group("tag").lower() if m.group("tag") else None
        ident, classes = None, set()
        for kind, name in re.findall(r"([#.])([\w-]+)", m.group("rest")):
            if kind == "#":
                ident = name
            else:
                classes.add(name)
        steps.append((tag, ident, frozenset(classes)))
    return steps


def _matches(step, tag, attrs) -> bool:
    want_tag, want_id, want_classes = step
    if want_tag and want_tag != tag:
        return False
    if want_id and attrs.get("id") != want_id:
        return False
    return not want_classes or want_classes <= set((attrs.get("class") or "").split())


def _lies_within(stack, steps) -> bool:
    """Whether the open elements, outermost first, hold elements that match all steps in this order."""
    left = len(steps)
    for tag, attrs in reversed(stack):
        if left and _matches(steps[left - 1], tag, attrs):
            left -= 1
    return not left


class _FirstMatch(HTMLParser):
    def __init__(self, html: str, steps):
        super().__init__(convert_charrefs=False)
        self.html, self.steps = html, steps
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", html)]
        self.stack: list[tuple[str, dict]] = []
        self.depth = None
        self.start = None
        self.end = None

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v or "") for k, v in attrs}
        if self.start is None and _matches(self.steps[-1], tag, attrs) and _lies_within(self.stack, self.steps[:-1]):
            self.start = self._offset() + len(self.get_starttag_text() or "")
            self.depth = len(self.stack)
            if tag in VOID:
                self.end = self.start
        if tag not in VOID:
            self.stack.append((tag, attrs))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                if self.end is None and self.depth is not None and i <= self.depth:
                    self.end = self._offset()
                del self.stack[i:]
                return


def first_inner_html(html: str | None, selector: str) -> str | None:
    """Inner HTML of the first element matching ``selector``, or None."""
    if not html:
        return None
    parser = _FirstMatch(html, parse_selector(selector))
    parser.feed(html)
    parser.close()
    if parser.start is None:
        return None
    return html[parser.start:parser.end if parser.end is not None else len(html)]


_inner_html = F.udf(first_inner_html, StringType(), useArrow=False)


def select_inner_html(html: Column, selector: Column) -> Column:
    """Column expression: inner HTML of the first element matching the row's selector."""
    return _inner_html(html, selector)


class _AnchorsWithin(HTMLParser):
    """Start tags of the anchors inside any element that matches."""

    def __init__(self, steps):
        super().__init__(convert_charrefs=False)
        self.steps, self.stack, self.found = steps, [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and _lies_within(self.stack, self.steps):
            self.found.append(self.get_starttag_text())
        if tag not in VOID:
            self.stack.append((tag, {k: v or "" for k, v in reversed(attrs)}))  # the first of equal names counts

    # A slash at the end closes nothing in HTML.
    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return


def anchor_tags_within(html: str | None, selector: str) -> list[str]:
    """Start tags of all anchors inside elements matching ``selector``, in document order."""
    parser = _AnchorsWithin(parse_selector(selector))
    parser.feed(html or "")
    parser.close()
    return parser.found


_anchors = F.udf(anchor_tags_within, ArrayType(StringType()), useArrow=False)


def anchor_hrefs_within(html: Column, selector: str) -> Column:
    """Like ``anchor_hrefs``, for the anchors inside any element matching ``selector`` only."""
    return hrefs_of_tags(_anchors(html, F.lit(selector)))
