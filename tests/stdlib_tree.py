"""A second tree builder on the standard library's ``html.parser``.

Slower than the library's tokenizer, and written independently of it; the
tests build both trees for every page of the test tables and compare every
selection.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pagesift.functions.html import VOID_ELEMENTS, Document


class _Builder(HTMLParser):
    def __init__(self, doc: Document):
        super().__init__(convert_charrefs=True)
        self.doc = doc
        self.stack: list[int] = []

    def _attrs(self, attrs):
        values = {}
        for k, v in attrs:
            if k not in values:
                values[k] = "" if v is None else v
        return values

    def handle_starttag(self, tag, attrs):
        i = self.doc.open(tag, self._attrs(attrs))
        if tag in VOID_ELEMENTS:
            self.doc.close(i)
        else:
            self.stack.append(i)

    def handle_startendtag(self, tag, attrs):
        self.doc.close(self.doc.open(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.doc.tags[self.stack[depth]] == tag:
                while len(self.stack) > depth:
                    self.doc.close(self.stack.pop())
                return

    def handle_data(self, data):
        if self.stack and self.doc.tags[self.stack[-1]] in ("script", "style"):
            return
        self.doc.pieces.append(data)


def parse_with_stdlib(html: str) -> Document:
    doc = Document()
    builder = _Builder(doc)
    builder.feed(html)
    builder.close()
    while builder.stack:
        doc.close(builder.stack.pop())
    return doc
