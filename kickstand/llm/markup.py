"""Parse HTML, including malformed markup, into a flat sequence of block-level tags and text blocks."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Tag categories: possible article containers, paragraph-level content, and semantic boilerplate.
CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
_PARAGRAPHS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption address details summary "
    "caption thead tfoot th fieldset".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog noscript template".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset(
    "button select label svg iframe object canvas audio video".split()
)
_VOID = frozenset("area base col embed img input link meta source track wbr".split())
_BLOCKS = CONTAINERS | _PARAGRAPHS | _BOILERPLATE_TAGS

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo "
    "sidebar complementary widget related share sharing social "
    "cookie cookies consent notice popup modal newsletter subscribe search comment comments reply replies".split()
)

# Keywords that indicate an article, and a superset that also covers parts of an article.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | frozenset(
    "body caption content intro lead paragraph summary text".split()
)

# Open elements that each start tag implicitly closes. Other block tags only close an open <p>.
_ENDED_BY = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matches words and the short numbers that identify layout columns. Longer numbers are article IDs and are skipped.
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<!\d)(?<!post-)\d\d?(?!\d)")
# Modifier and taxonomy classes, which do not describe the element itself, as in `has-sidebar` or `post tag-social`.
_MODIFIER = re.compile(
    r"""(?:(?<![^\s"'])(?:has|with|no)|(?<=\s)(?:tag|category))[-_]\S*"""
)
# Python rejects integers with thousands of digits. Eight are enough to detect an out-of-range character reference.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Role(NamedTuple):
    """Properties shared by all elements at the same DOM path. Unnamed containers are distinguished by sibling order."""

    parent: int | None
    tag: str
    names: frozenset[str]
    is_furniture: bool
    in_article: bool

    @property
    def is_content(self) -> bool:
        return not self.names.isdisjoint(_CONTENT_NAMES)

    @property
    def is_named_article(self) -> bool:
        return self.tag not in ("html", "body") and not self.names.isdisjoint(
            _ARTICLE_NAMES
        )


class Token(NamedTuple):
    """A start tag, end tag or text block. `prose` is the number of characters in `text` that are outside links.

    Identical tokens with the same role have the same `key`. A start tag's key is its role hash.
    """

    key: int
    role: int
    text: str = ""
    prose: int = 0


class Page:
    """A parsed page: `tokens` in document order and `roles` keyed by hash, parents first. The root role is 0."""

    def __init__(self, html: str):
        self.tokens: list[Token] = []
        self.roles = {0: Role(None, "html", frozenset(), False, False)}
        # Open elements: a stack of their roles, each one's count of unnamed child containers, and counts by tag.
        self._open = [0]
        self._boxes = [0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked_chars, self._in_link = 0, False
        self._muted: list[str] = []

        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for tag, is_end, attributes, text in _strip_inline_boilerplate(
            zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5])
        ):
            if tag:
                self._add_tag(tag, is_end, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked_chars += self._in_link * len(self._pieces[-1])

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if not is_end:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif tag in ("br", "hr"):
            self._end_block()
        elif self._muted:
            if tag == self._muted[0]:
                self._muted = self._muted[:-1] if is_end else [*self._muted, tag]
        elif not is_end and _is_inline_boilerplate(tag, attributes):
            self._muted = [tag]
        elif tag == "a":
            self._in_link = not is_end

    def _start(self, tag: str, attributes: str) -> None:
        while self.roles[self._open[-1]].tag in _ENDED_BY.get(tag, ("p",)):
            self._close()
        names, is_hidden = _parse_attributes(attributes)
        parent = self._open[-1]
        # Ignore classes on <html> and <body>, as they identify the article rather than the layout.
        path = (
            [tag] if tag in ("html", "body") else [tag, str(is_hidden), *sorted(names)]
        )
        if tag in ("div", "tr", "td") and not names:
            self._boxes[-1] += 1
            path.append(f"#{self._boxes[-1]}")
        role = _hash(" ".join(path), parent)
        if role not in self.roles:
            in_article = self.roles[parent].in_article or tag in ("article", "main")
            boilerplate_markers = names & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
            if (
                in_article
                or names & _ARTICLE_NAMES
                or self.roles[parent].is_named_article
            ):
                boilerplate_markers.discard("header")
            is_boilerplate = tag not in ("html", "body", "main") and bool(
                boilerplate_markers or is_hidden
            )
            self.roles[role] = Role(
                parent, tag, frozenset(names), is_boilerplate, in_article
            )
        self._open.append(role)
        self._boxes.append(0)
        self._open_tags[tag] += 1
        self.tokens.append(Token(role, role))

    def _close(self) -> str:
        role = self._open.pop()
        self._boxes.pop()
        self.tokens.append(Token(~role, role))
        self._open_tags[tag := self.roles[role].tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            role = self._open[-1]
            self.tokens.append(
                Token(
                    _hash(f">{text}", role),
                    role,
                    text,
                    max(len(text) - self._linked_chars, 0),
                )
            )
        self._pieces, self._linked_chars, self._muted = [], 0, []


def _strip_inline_boilerplate(
    markup: Iterable[tuple],
) -> list[tuple[str | None, bool, str, str]]:
    """Return (tag, is_end, attributes, trailing text) tuples with closed inline boilerplate elements removed.

    Nested blocks, such as a media player's fallback content, are removed too. An unclosed element only suppresses
    text in its own block.
    """
    result, open_indices = [], defaultdict(list)
    for slash, tag, attributes, text in markup:
        tag = tag and tag.lower()
        if tag in _INLINE_BOILERPLATE_TAGS and not attributes.endswith("/"):
            if not slash:
                open_indices[tag].append(len(result))
            elif open_indices[tag]:
                del result[open_indices[tag][-1] :]
                for indices in open_indices.values():
                    del indices[bisect_left(indices, len(result)) :]
                tag = None
        result.append((tag, bool(slash), attributes, text))
    return result


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    if tag in _VOID or attributes.endswith("/"):
        return False
    names, is_hidden = _parse_attributes(attributes)
    return (
        tag in _INLINE_BOILERPLATE_TAGS
        or is_hidden
        or not names.isdisjoint(_BOILERPLATE_NAMES)
    )


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id and role attributes, and whether the element is hidden."""
    names, is_hidden = set(), False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name in ("class", "id", "role"):
            names.update(
                map(
                    str.lower,
                    _NAME.findall(
                        _MODIFIER.sub("", value) if name == "class" else value
                    ),
                )
            )
        is_hidden |= (
            name == "hidden" or name == "style" and bool(_INVISIBLE.search(value))
        )
    return names, is_hidden


def _hash(text: str, seed: int) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
