"""Lenient HTML parser that splits a page into text blocks linked to their elements. Accepts malformed input."""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from dataclasses import dataclass, field

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_SECTION_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup hr html main ol section summary table tbody "
    "tfoot thead tr ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | _BOILERPLATE_TAGS | _SECTION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot
    footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Prefixes that indicate boilerplate even in compound words, in English, German, French and Spanish.
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ary|ator|ed)|cookie|newsletter|related|sidebar|kommentare|werbung|publicite|"
    "comentario|publicidad"
)
# ARIA roles and microdata properties treated as equivalent to the ``article`` and ``main`` tags.
_LANDMARKS = {"article": "article", "articleBody": "main", "main": "main"}

# Captions that introduce reader comments or an ad, in the same four languages. Matched against the full text.
COMMENTS_CAPTION = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments?|(?:leser)?kommentare|commentaires|comentarios)(?: \(?\d+\)?)?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_ADVERT_CAPTION = re.compile(
    "advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?:\s[^<>]*/>|/>|(?:\s[^>]*+)?>(?P<content>.*?)
        (?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``furniture`` holds its boilerplate hints: words marking it as a menu, ad, comment, etc.

    ``landmark`` is ``article`` or ``main`` if it is marked up as one, and ``end`` is the index of the first block after
    it. ``anchor`` holds its id when the id is the only source of boilerplate hints.
    """

    tag: str
    parent: Element | None = field(default=None, repr=False)
    style: str = ""
    furniture: frozenset[str] = frozenset()
    anchor: str = ""
    landmark: str = ""
    silent: bool = False
    link: bool = False
    code: bool = False
    end: int = sys.maxsize


@dataclass(slots=True)
class Block:
    text: str
    link_density: float
    element: Element


class Page:
    """A parsed page: its ``title``, block-level ``elements`` in document order (root first), and text ``blocks``."""

    def __init__(self, source: str) -> None:
        root = Element("")
        self.title = ""
        self.elements: list[Element] = [root]
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._runs: list[str] = []
        self._linked = 0
        self._after_break = False

        position = 0
        for markup in _MARKUP.finditer(source):
            self._text(source[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
            elif markup["content"] and markup["raw"].lower() == "title":
                self.title = self.title or " ".join(
                    _unescape_html(markup["content"]).split()
                )
        self._text(source[position:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if raw and not self._open[-1].silent:
            text = _unescape_html(raw)
            self._runs.append(text)
            self._linked += len(" ".join(text.split())) if self._open[-1].link else 0
            self._after_break &= text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row end the block.
            if self._after_break:
                self._end_block()
            self._runs.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self._end(open_tag)
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS and attributes.endswith("/"):
            return

        element = self._element(tag, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.elements.append(element)

    def _element(self, tag: str, attributes: str) -> Element:
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        landmark = _LANDMARKS.get(tag) or _LANDMARKS.get(
            attrs.get("role") or attrs.get("itemprop"), ""
        )
        in_heading = parent.tag in HEADINGS
        hints = id_hints = frozenset()
        # Inside code blocks, a class such as "comment" is syntax highlighting, not a boilerplate hint.
        if not (
            tag in ("html", "body")
            or landmark == "main"
            or enclosing.code
            and tag not in _BLOCK_TAGS
        ):
            hints = _BOILERPLATE_TAGS & {tag} | _get_boilerplate_hints(attrs)
            id_hints = (
                frozenset()
                if in_heading
                else _find_boilerplate_words(attrs.get("id", ""))
            )
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _INVISIBLE.search(attrs.get("style", ""))
        )
        return Element(
            tag,
            parent=parent,
            style=attrs.get("class", ""),
            furniture=hints | id_hints,
            anchor=attrs["id"] if id_hints and not hints else "",
            landmark=landmark,
            silent=bool(
                enclosing.silent
                or hidden
                or tag in _IGNORED_TAGS
                or (hints or id_hints)
                and tag not in _BLOCK_TAGS
            ),
            link=enclosing.link
            or tag == "a"
            and "href" in attrs
            and not (in_heading and _is_content_anchor(attrs["href"])),
            code=enclosing.code or tag in ("code", "pre"),
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag never closes a visible block, but closing a hidden element closes all its descendants.
        while self._open_tags[tag]:
            innermost = self._open[-1]
            if innermost.tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS and not innermost.silent:
                    return
                self._open_blocks.pop().end = len(self.blocks)
            self._open_tags[self._open.pop().tag] -= 1
            if innermost.tag == tag:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._runs).split())
        element = self._open_blocks[-1]
        if text and not (
            element.tag in ("div", "p") and _ADVERT_CAPTION.fullmatch(text)
        ):
            self.blocks.append(Block(text, self._linked / len(text), element))
            if element.tag in HEADINGS:
                _clear_heading_anchor_hints(element, text)
        self._runs, self._linked = [], 0


def _get_boilerplate_hints(attributes: dict[str, str]) -> frozenset[str]:
    if not attributes:
        return frozenset()
    label = attributes.get("aria-label", "")
    if COMMENTS_CAPTION.fullmatch(label) or _ADVERT_CAPTION.fullmatch(label):
        return frozenset([label.lower()])
    return _find_boilerplate_words(
        " ".join(
            attributes.get(name, "") for name in ("class", "role", "itemprop")
        ).strip()
    )


def _find_boilerplate_words(names: str) -> frozenset[str]:
    if not names:
        return frozenset()
    words = map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", names)))
    return frozenset(
        word
        for word in words
        if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.match(word)
    )


def _is_content_anchor(href: str) -> bool:
    """Return whether ``href`` is a same-page link to a non-boilerplate target, such as a heading permalink."""
    return len(href) > 1 and href.startswith("#") and not _find_boilerplate_words(href)


def _clear_heading_anchor_hints(heading: Element, text: str) -> None:
    """Clear hints from an id that is the heading's slug, e.g. "social-history", unless every word is boilerplate."""
    words = set(_NAME_WORD.findall(text.lower()))
    for element in (heading, heading.parent):
        if (
            element.anchor
            and words == set(_NAME_WORD.findall(element.anchor.lower()))
            and words - element.furniture
        ):
            element.furniture = frozenset()


def _unescape_html(raw: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw))
        if "&" in raw
        else raw
    )
