"""Parse an HTML page into a tree of block elements with subtree hashes, and extract main text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html import unescape
from string import digits
from typing import NamedTuple

import xxhash

# HTML tag names, grouped by their role in a page.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | set(
    "p blockquote pre ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCKS = (
    _PROSE
    | _BOILERPLATE_TAGS
    | set(
        "main article section div hgroup address center details summary fieldset".split()
    )
)
_CONTROLS = frozenset("button select svg canvas object video audio".split())
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe template".split()
}
# Open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header hidden masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Keywords that identify the article on pages without <article> or <main> elements.
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    is_furniture: bool = False
    is_marked: bool = (
        False  # tag or attributes identify it as the article or its container
    )
    content: list[str] = field(default_factory=list)
    subtree: int | None = (
        None  # subtree hash, set on close if the element contains any text
    )


class Block(NamedTuple):
    """A run of text uninterrupted by block-level tags."""

    element: Element
    text: str
    is_links: bool


class Page:
    """Lenient HTML parser that closes unclosed elements and omits inline markup from the tree."""

    def __init__(self, html: str):
        self.root = self._current = Element("", None)
        self.elements, self.blocks = [self.root], []
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._linked, self._in_link = 0, False
        self._hidden: list[str] = []
        self._hidden_in = self.root

        pos = 0
        while token := _TOKEN.search(html, pos):
            self._text(html[pos : token.start()])
            pos = token.end()
            closing, tag, attributes = token.groups("")
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in _HIDDEN_TAG_END_PATTERNS:
                pos = _HIDDEN_TAG_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._text(html[pos:])
        while self._current:
            self._close()

    def subtrees(self) -> set[int]:
        return {element.subtree for element in self.elements} - {None}

    def main_text(self, template_hashes: Container[int]) -> str:
        """Return the article text, excluding boilerplate and the subtrees in ``template_hashes``.

        A recurring paragraph inside the article, such as a quotation, is kept as content.
        """
        boilerplate = self._below({e for e in self.elements if e.is_furniture})
        blocks = [block for block in self.blocks if block.element not in boilerplate]
        if not blocks:
            return ""
        recurring = {e for e in self.elements if e.subtree in template_hashes}
        article = self._article(blocks, self._below(recurring))
        in_article = self._below({article})
        recurring -= {
            *_get_ancestor_chain(article),
            *(e for e in in_article if e.tag in _PROSE),
        }
        excluded = self._below(recurring)
        return "\n\n".join(
            block.text
            for block in blocks
            if block.element not in excluded
            and (
                block.element in in_article or not (article.is_marked or block.is_links)
            )
        )

    def _article(self, blocks: list[Block], recurring: set[Element]) -> Element:
        """Return the ``<article>`` or ``<main>`` element with the most page-specific text.

        Falls back to a container of the highest-scoring prose.
        """
        direct_scores: Counter[Element] = Counter()
        for element, text, is_links in blocks:
            direct_scores[element] += len(text) / (
                1000 if is_links or element in recurring else 1
            )
        subtree_scores = direct_scores.copy()
        for element in reversed(self.elements[1:]):
            subtree_scores[element.parent] += subtree_scores[element]
            if element.tag in _PROSE:
                direct_scores[element.parent] += direct_scores.pop(element, 0)
        for tag in ("article", "main"):
            if candidates := [
                e for e in self.elements if e.tag == tag and subtree_scores[e]
            ]:
                return max(candidates, key=subtree_scores.get)
        top_element = max(direct_scores, key=direct_scores.get)
        candidates = [
            element for element in _get_ancestor_chain(top_element) if element.is_marked
        ]
        h1_ancestors = set(
            _get_ancestor_chain(
                next((b.element for b in blocks if b.element.tag == "h1"), None)
            )
        )
        return min(
            candidates,
            key=lambda element: element not in h1_ancestors,
            default=top_element,
        )

    def _below(self, roots: set[Element]) -> set[Element]:
        subtree_elements = set(roots)
        subtree_elements.update(
            e for e in self.elements if e.parent in subtree_elements
        )
        return subtree_elements

    def _text(self, text: str) -> None:
        if text and not self._hidden:
            self._pending.append(unescape(text))
            self._linked += self._in_link * len(self._pending[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        # Inside <pre>, classes such as "comment" are only for syntax highlighting.
        labels = () if self._open["pre"] else _extract_labels(tag, attributes)
        if tag in _BLOCKS:
            self._end_block()
            to_close = (
                ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                if _CONTROLS.isdisjoint(self._hidden[:1])
                else ()
            )
            while self._current.tag in to_close:
                self._close()
            # Per the HTML standard, a nested <article> is a comment on the outer one.
            is_comment = tag == "article" and self._open[tag] > 0
            words = {tag, *labels}
            is_boilerplate = (
                is_comment
                or tag in _BOILERPLATE_TAGS
                or bool(words & _BOILERPLATE_WORDS)
            )
            self._current = Element(
                tag, self._current, is_boilerplate, bool(words & _ARTICLE_WORDS)
            )
            self.elements.append(self._current)
            self._open[tag] += 1
            if tag == "main" or tag == "h1" and self._open["article"]:
                self._claim_wrappers()
        elif tag == "br":
            self._text(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag in _VOID
            or tag in ("html", "head", "body")
            or _is_self_closing(attributes)
        ):
            return
        elif self._hidden:
            self._hidden += [tag] * (tag == self._hidden[0])
        elif tag in _CONTROLS or not _BOILERPLATE_WORDS.isdisjoint(labels):
            self._hidden, self._hidden_in = [tag], self._current
        elif tag == "a":
            self._in_link = True

    def _claim_wrappers(self) -> None:
        """Clear the boilerplate flag on ancestors of ``<main>`` or the first article ``<h1>``."""
        claim_key = f"claimed {self._current.tag}"
        if not (self._open[claim_key] or self._open["aside"] or self._open["nav"]):
            self._open[claim_key] = 1
            for element in _get_ancestor_chain(self._current):
                element.is_furniture = False

    def _end_tag(self, tag: str) -> None:
        if self._open[tag]:
            while self._close().tag != tag:
                pass
        elif tag in self._hidden[-1:]:
            self._hidden.pop()
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()
        elif tag == "br":
            self._text(" ")

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.blocks.append(Block(self._current, text, 2 * self._linked > len(text)))
            self._current.content.append(text)
        self._pending, self._linked = [], 0

    def _close(self) -> Element:
        """Close the current element and compute its hash from its tag, text and child hashes."""
        self._end_block()
        element, self._current, self._in_link = (
            self._current,
            self._current.parent,
            False,
        )
        self._open[element.tag] -= 1
        if element is self._hidden_in:
            self._hidden = []
        if element.content:
            serialized = "\n".join([element.tag, *element.content]).encode()
            element.subtree = xxhash.xxh3_64_intdigest(serialized) - 2**63
            if element.parent:
                element.parent.content.append(f"\t{element.subtree}")
        return element


def _get_ancestor_chain(element: Element | None) -> list[Element]:
    ancestors = []
    while element:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash. A slash ending an unquoted value is part of that value."""
    return f" {attributes}".endswith(('"/', "'/", " /"))


def _extract_labels(tag: str, attributes: str) -> Iterator[str]:
    """Yield descriptive keywords from a start tag's attributes.

    Heading ids are skipped because they only repeat the heading text.
    """
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            yield "hidden"
        elif (
            name in ("class", "role", "itemprop")
            or name == "id"
            and tag not in _HEADINGS
        ):
            for label in value.split():
                normalized = _CAMEL_CASE_BOUNDARY.sub("-", label).lower()
                if not normalized.startswith(_STATE_PREFIXES):
                    words = re.split("[_-]", f"{normalized}-{label.lower()}")
                    yield from (word.rstrip(digits) for word in words)
