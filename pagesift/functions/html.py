"""Element selection over captured HTML pages.

This is the only per-document Python in the library.  It runs inside Spark
tasks (see :mod:`pagesift.operators.extract`), one page at a time, and turns a
serialised page into the few element texts and attributes that the table jobs
need.  Everything that is done with those values afterwards is Spark
expressions.

Tree rules, chosen to match how a browser serialises its DOM:

* text is the concatenation of all descendant text, entities decoded and
  untrimmed; text inside ``script`` and ``style`` and comments is skipped;
* void elements (``img``, ``link``, ``br`` ...) close at once and have no text;
* an end tag closes the nearest open element of that name and everything
  opened inside it; an end tag with no open element of that name is ignored;
* elements still open at the end of the page close there.

A :class:`Select` names which elements to return.  It matches on tag, class
tokens, the exact class attribute or another attribute, and may carry child
selectors that are searched among the descendants of each match.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from html import unescape

# Elements that never have content in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr "
    "basefont bgsound frame keygen command".split()
)

# Class attributes are split on ASCII white space only.
_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")


@dataclass(frozen=True)
class Select:
    """Which elements to return, and what to return for each.

    ``name`` is the output field.  A match needs every given condition:
    ``tag``; every class token in ``classes``; a class attribute equal to
    ``class_exact``; attribute ``attr`` present (and equal to ``attr_value``
    when that is given).

    The output of one selector is

    * ``exists=True``: whether anything matched (boolean);
    * with no ``attrs`` and no ``children``: the text of the matches;
    * otherwise a record with ``text`` (when ``text=True``), one field per
      attribute in ``attrs`` and one per child selector.

    ``first=True`` keeps the first match in document order (``None`` when
    there is none); otherwise all matches are returned as a list.
    """

    name: str
    tag: str | None = None
    classes: tuple[str, ...] = ()
    class_exact: str | None = None
    attr: str | None = None
    attr_value: str | None = None
    first: bool = False
    text: bool = True
    attrs: tuple[str, ...] = ()
    children: tuple["Select", ...] = ()
    exists: bool = False

    @property
    def is_record(self) -> bool:
        return bool(self.attrs or self.children)


_SELECTOR_SYNTAX = re.compile(
    r"^(?P<tag>[a-zA-Z][a-zA-Z0-9]*)?(?P<classes>(?:\.[A-Za-z0-9_\-]+)*)"
    r"(?:\[(?P<attr>[A-Za-z_:][A-Za-z0-9_:\-]*)(?:=(?P<value>[^\]]*))?\])?$"
)


def parse_selector(text: str, name: str | None = None, **options) -> Select:
    """Build a :class:`Select` from ``tag.class1.class2[attr=value]``.

    Only this simple form is supported: a tag, class tokens and one attribute
    test, all optional.  ``options`` are passed to :class:`Select`.
    """
    m = _SELECTOR_SYNTAX.match(text.strip())
    if not m or not text.strip():
        raise ValueError(f"unsupported selector: {text!r}")
    classes = tuple(c for c in m.group("classes").split(".") if c)
    value = m.group("value")
    if value is not None and len(value) >= 2 and value[0] == value[-1] and value[0] in "'\"":
        value = value[1:-1]
    return Select(
        name=name or text,
        tag=m.group("tag").lower() if m.group("tag") else None,
        classes=classes,
        attr=m.group("attr").lower() if m.group("attr") else None,
        attr_value=value,
        **options,
    )


class Document:
    """A parsed page: elements in document order with their text spans.

    ``by_tag`` and ``by_class`` list element indexes per tag and per class
    token, in document order, so a selector visits only its candidates.
    """

    __slots__ = ("tags", "attrs", "first_piece", "end_piece", "last_desc", "pieces", "by_tag", "by_class", "_tokens")

    def __init__(self):
        self.tags: list[str] = []
        self.attrs: list[dict] = []
        self.first_piece: list[int] = []
        self.end_piece: list[int] = []
        self.last_desc: list[int] = []
        self.pieces: list[str] = []
        self.by_tag: dict[str, list[int]] = {}
        self.by_class: dict[str, list[int]] = {}
        self._tokens: dict[int, frozenset] = {}

    def __len__(self) -> int:
        return len(self.tags)

    # -- building -----------------------------------------------------------
    def open(self, tag: str, attrs: dict) -> int:
        """Start element ``tag``; its text starts at the next text piece."""
        i = len(self.tags)
        self.tags.append(tag)
        self.attrs.append(attrs)
        self.first_piece.append(len(self.pieces))
        self.end_piece.append(-1)
        self.last_desc.append(i)
        self.by_tag.setdefault(tag, []).append(i)
        value = attrs.get("class")
        if value:
            tokens = frozenset(t for t in _CLASS_SPLIT.split(value) if t)
            self._tokens[i] = tokens
            for t in tokens:
                self.by_class.setdefault(t, []).append(i)
        return i

    def close(self, i: int) -> None:
        """End element ``i``: its text and descendants end here."""
        self.end_piece[i] = len(self.pieces)
        self.last_desc[i] = len(self.tags) - 1

    # -- reading ------------------------------------------------------------
    def text(self, i: int) -> str:
        return "".join(self.pieces[self.first_piece[i]:self.end_piece[i]])

    def class_tokens(self, i: int) -> frozenset:
        return self._tokens.get(i, _NO_TOKENS)

    def matches(self, i: int, sel: Select) -> bool:
        if sel.tag is not None and self.tags[i] != sel.tag:
            return False
        attrs = self.attrs[i]
        if sel.class_exact is not None and attrs.get("class") != sel.class_exact:
            return False
        if sel.classes:
            tokens = self.class_tokens(i)
            for c in sel.classes:
                if c not in tokens:
                    return False
        if sel.attr is not None:
            if sel.attr not in attrs:
                return False
            if sel.attr_value is not None and attrs[sel.attr] != sel.attr_value:
                return False
        return True

    def _candidates(self, sel: Select):
        """Index list that holds every possible match, or None for all."""
        if sel.classes:
            return self.by_class.get(sel.classes[0], _NO_NODES)
        if sel.class_exact is not None:
            first = next((t for t in _CLASS_SPLIT.split(sel.class_exact) if t), None)
            return self.by_class.get(first, _NO_NODES) if first else None
        if sel.tag is not None:
            return self.by_tag.get(sel.tag, _NO_NODES)
        return None

    def find(self, sel: Select, scope: int | None = None) -> list[int]:
        """Indexes of matching elements, in document order, below ``scope``."""
        if scope is None:
            lo, hi = 0, len(self.tags)
        else:
            lo, hi = scope + 1, self.last_desc[scope] + 1
        stop_at_first = sel.first or sel.exists
        candidates = self._candidates(sel)
        if candidates is None:
            candidates, start = range(lo, hi), 0
        else:
            start = bisect_left(candidates, lo)
        out = []
        for k in range(start, len(candidates)):
            i = candidates[k]
            if i >= hi:
                break
            if self.matches(i, sel):
                out.append(i)
                if stop_at_first:
                    break
        return out

    def select(self, sel: Select, scope: int | None = None):
        """The value of one selector, as described on :class:`Select`."""
        found = self.find(sel, scope)
        if sel.exists:
            return bool(found)
        values = [self._value(i, sel) for i in found]
        if sel.first:
            return values[0] if values else None
        return values

    def _value(self, i: int, sel: Select):
        if not sel.is_record:
            return self.text(i)
        rec = {}
        if sel.text:
            rec["text"] = self.text(i)
        attrs = self.attrs[i]
        for a in sel.attrs:
            rec[a] = attrs.get(a)
        for child in sel.children:
            rec[child.name] = self.select(child, i)
        return rec


_NO_TOKENS: frozenset = frozenset()
_NO_NODES: list = []

# One pass over the markup finds, at each '<': a comment, a start tag name, an
# end tag, or a declaration or processing instruction.  The rest is text.
_MARKUP = re.compile(r"<(?:(!--)|([a-zA-Z][^\t\n\f\r />]*)|/([a-zA-Z][^\t\n\f\r />]*)[^>]*>|[!?])")
# The rest of a start tag: attributes (quoted values may hold '>') up to '>'.
_TAG_REST = re.compile(r"""((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_ATTR = re.compile(
    r"""([^\t\n\f\r />"'=][^\t\n\f\r />"'=]*)(?:[\t\n\f\r ]*=[\t\n\f\r ]*("[^"]*"|'[^']*'|[^\t\n\f\r >]*))?"""
)
# Raw-text elements end only at their own end tag.
_RAW_END = {
    "script": re.compile(r"</script[\t\n\f\r />]", re.I),
    "style": re.compile(r"</style[\t\n\f\r />]", re.I),
}


def _attributes(text: str) -> dict:
    attrs = {}
    if not text:
        return attrs
    for name, value in _ATTR.findall(text):
        name = name.lower()
        if name in attrs:
            continue
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        attrs[name] = unescape(value) if "&" in value else value
    return attrs


def _text(piece: str) -> str:
    return unescape(piece) if "&" in piece else piece


def parse_html(html: str) -> Document:
    """Parse one serialised page into a :class:`Document`.

    The loop is written out flat, with the document's lists bound to locals,
    because it runs once per element of every captured page.
    """
    doc = Document()
    pieces, tags, attr_list = doc.pieces, doc.tags, doc.attrs
    first_piece, end_piece, last_desc = doc.first_piece, doc.end_piece, doc.last_desc
    by_tag, by_class, tokens_of = doc.by_tag, doc.by_class, doc._tokens
    split_class = _CLASS_SPLIT.split
    stack: list[int] = []
    pos, n = 0, len(html)
    search, tag_rest = _MARKUP.search, _TAG_REST.match
    while pos < n:
        m = search(html, pos)
        if m is None:
            pieces.append(_text(html[pos:]))
            break
        start = m.start()
        if start > pos:
            pieces.append(_text(html[pos:start]))
        comment, start_name, end_name = m.groups()
        if start_name:
            rest = tag_rest(html, m.end())
            if rest is None:
                break
            tag = start_name.lower()
            raw = rest.group(1)
            attrs = _attributes(raw) if raw else {}
            i = len(tags)
            tags.append(tag)
            attr_list.append(attrs)
            first_piece.append(len(pieces))
            end_piece.append(-1)
            last_desc.append(i)
            nodes = by_tag.get(tag)
            if nodes is None:
                by_tag[tag] = [i]
            else:
                nodes.append(i)
            value = attrs.get("class")
            if value:
                tokens = frozenset(t for t in split_class(value) if t)
                tokens_of[i] = tokens
                for t in tokens:
                    nodes = by_class.get(t)
                    if nodes is None:
                        by_class[t] = [i]
                    else:
                        nodes.append(i)
            pos = rest.end()
            if tag in VOID_ELEMENTS or raw.endswith("/"):
                end_piece[i] = len(pieces)
            elif tag in _RAW_END:
                end = _RAW_END[tag].search(html, pos)
                gt = -1 if end is None else html.find(">", end.end() - 1)
                pos = n if gt < 0 else gt + 1
                end_piece[i] = len(pieces)
            else:
                stack.append(i)
        elif end_name:
            tag = end_name.lower()
            pos = m.end()
            if stack and tags[stack[-1]] == tag:
                i = stack.pop()
                end_piece[i] = len(pieces)
                last_desc[i] = len(tags) - 1
                continue
            for depth in range(len(stack) - 2, -1, -1):
                if tags[stack[depth]] == tag:
                    while len(stack) > depth:
                        doc.close(stack.pop())
                    break
        elif comment:
            end = html.find("-->", m.end())
            pos = n if end < 0 else end + 3
        else:
            end = html.find(">", m.end())
            pos = n if end < 0 else end + 1
    while stack:
        doc.close(stack.pop())
    return doc


def _start_tag_matches(tag: str, attrs: dict, sel: Select) -> bool:
    if sel.tag is not None and tag != sel.tag:
        return False
    if sel.class_exact is not None and attrs.get("class") != sel.class_exact:
        return False
    if sel.classes:
        value = attrs.get("class")
        tokens = set(_CLASS_SPLIT.split(value)) if value else set()
        if not all(c in tokens for c in sel.classes):
            return False
    if sel.attr is not None:
        if sel.attr not in attrs:
            return False
        if sel.attr_value is not None and attrs[sel.attr] != sel.attr_value:
            return False
    return True


def has_match(html: str | None, sel: Select) -> bool:
    """Whether any element of the page matches ``sel`` (its own tests only).

    Tokenizes like :func:`parse_html` but builds no tree and stops at the
    first match, so checking for a marker near the top of a page is cheap.
    """
    if not html:
        return False
    pos, n = 0, len(html)
    search, tag_rest = _MARKUP.search, _TAG_REST.match
    while pos < n:
        m = search(html, pos)
        if m is None:
            return False
        comment, start_name, end_name = m.groups()
        if start_name:
            rest = tag_rest(html, m.end())
            if rest is None:
                return False
            tag = start_name.lower()
            raw = rest.group(1)
            if _start_tag_matches(tag, _attributes(raw) if raw else {}, sel):
                return True
            pos = rest.end()
            if tag in _RAW_END and not (tag in VOID_ELEMENTS or raw.endswith("/")):
                end = _RAW_END[tag].search(html, pos)
                gt = -1 if end is None else html.find(">", end.end() - 1)
                pos = n if gt < 0 else gt + 1
        elif end_name:
            pos = m.end()
        elif comment:
            end = html.find("-->", m.end())
            pos = n if end < 0 else end + 3
        else:
            end = html.find(">", m.end())
            pos = n if end < 0 else end + 1
    return False


def element_spans(html: str, sel: Select) -> list[list[int]]:
    """Where each element that passes the tests of ``sel`` stands, in document order.

    A span runs from the '<' of the start tag to behind the '>' of the end tag, or to
    the place where the element is closed without one.
    """
    spans: list[list[int]] = []
    open_tags: list[tuple[str, list[int] | None]] = []
    pos = 0
    while (m := _MARKUP.search(html, pos)) is not None:
        comment, start_name, end_name = m.groups()
        if start_name:
            rest = _TAG_REST.match(html, m.end())
            if rest is None:
                break
            tag, raw, span = start_name.lower(), rest.group(1), None
            if _start_tag_matches(tag, _attributes(raw), sel):
                span = [m.start(), len(html)]
                spans.append(span)
            pos = rest.end()
            if tag in VOID_ELEMENTS or raw.endswith("/"):
                closed = True
            elif closed := tag in _RAW_END:
                end = _RAW_END[tag].search(html, pos)
                gt = -1 if end is None else html.find(">", end.end() - 1)
                pos = len(html) if gt < 0 else gt + 1
            if not closed:
                open_tags.append((tag, span))
            elif span:
                span[1] = pos
        elif end_name:
            tag, pos = end_name.lower(), m.end()
            if any(t == tag for t, _ in open_tags):
                closing = None
                while closing != tag:
                    closing, span = open_tags.pop()
                    if span:
                        span[1] = pos if closing == tag else m.start()
        else:
            end = html.find("-->" if comment else ">", m.end())
            pos = len(html) if end < 0 else end + (3 if comment else 1)
    return spans


def select_all(html: str | None, selectors) -> dict | None:
    """Apply several selectors to one page; ``None`` for a missing page."""
    if html is None:
        return None
    doc = parse_html(html)
    return {sel.name: doc.select(sel) for sel in selectors}
