"""Parse HTML into text blocks with structural metadata.

Like a browser, the parser tolerates missing or unmatched end tags and markup inside scripts. It
runs in linear time without recursion, regardless of nesting depth.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple
from zlib import crc32

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    """p ul ol li dl dt dd blockquote pre address figure figcaption table caption thead tbody tfoot
    tr td th details summary hgroup""".split()
)
_CONTAINER_TAGS = frozenset(
    """div section article main header footer nav aside menu form fieldset legend dialog
    center""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)

# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, roles and class or id words that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    """nav aside footer menu dialog button select label svg canvas object audio video
    template""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """navigation banner contentinfo complementary search menu menubar dialog alertdialog alert
    form""".split()
)
_INTRUSIVE_CONTENT_WORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo comment comments commentlist
    reply replies disqus""".split()
)
_BOILERPLATE_WORDS = _INTRUSIVE_CONTENT_WORDS | frozenset(
    """navigation pagination pager toolbar topbar skip foot copyright side aside rail widget cta
    banner consent gdpr notice alert disclaimer popup modal overlay paywall subscribe signup login
    share sharing social tags related recommended trending popular responses discussion""".split()
)

# Boilerplate words stay unambiguous when combined with these. With any other word, as in
# "side-effects" or "share-price", they may describe a topic instead.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons col column container content
    entry form icons inline inner item left link links list main page panel post posts reader right
    section site slot stories thread top unit user wrap wrapper""".split()
)
_BOILERPLATE_SUBSTRINGS = re.compile(
    "nav(?![a-z])|navbar|menu|breadcrumb|footer|sidebar|advert|cookie|newsletter|comment(s|list)"
)
_HEADER_WORDS = frozenset(("header", "masthead", "logo"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story", "content"))

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | !(?=--).*?(?:--!?>|\Z)
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|hidden|style")
_HIDDEN_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")

# Classes such as "has-sidebar" or "tag-ads" describe an element's context or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*+")
_SERIAL_NUMBER = re.compile("[0-9]{3,}")
_OVERLONG_REFERENCE = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")

# Pages from the same host reuse the same start tags, so cache their parsed hints.
_MAX_CACHED_TAGS = 10_000
_MAX_CACHED_TAG_LENGTH = 200


class Block(NamedTuple):
    """Structural metadata for a text block. Depths are counts of open elements.

    ``place`` is a hash of the block's container path, so paragraphs of the same text share it.
    ``shared_depth`` is the number of ancestors shared with the previous block. ``article_depth`` is
    the depth of the enclosing article, else of the main element, else 0. ``heading_rank`` is 1 to 6
    for headings, else 0. ``is_furniture`` flags boilerplate.
    """

    place: int
    box_depth: int
    shared_depth: int
    article_depth: int
    heading_rank: int
    is_furniture: bool
    is_links: bool


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    place: int = 0
    box_depth: int = 0
    article_depth: int = 0
    main_depth: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    is_doubtful: bool = False


class _TagHints(NamedTuple):
    """Hints derived from a start tag alone. ``label`` is its container path segment, if any."""

    label: bytes
    is_main: bool
    is_article: bool
    is_header: bool
    is_furniture: bool
    names_article: bool
    names_intruder: bool
    names_furniture: bool
    hints_furniture: bool


_remembered: dict[tuple[str, str], _TagHints] = {}


def read_blocks(html: str) -> tuple[list[str], list[Block]]:
    """Return the unescaped, whitespace-normalized text and metadata of non-empty blocks, in order."""
    parser = _BlockParser()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.texts, parser.blocks


def _get_tag_hints(tag: str, attributes: str) -> _TagHints:
    attributes = attributes.lower()
    key = tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
    if hints := _remembered.get(key):
        return hints
    hints = _parse_tag_hints(*key)
    if len(key[0]) + len(key[1]) <= _MAX_CACHED_TAG_LENGTH:
        if len(_remembered) >= _MAX_CACHED_TAGS:
            _remembered.clear()
        _remembered[key] = hints
    return hints


def _parse_tag_hints(tag: str, attributes: str) -> _TagHints:
    values = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
    }
    names, role = f"{values.get('class', '')} {values.get('id', '')}", values.get(
        "role", ""
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    names = _SERIAL_NUMBER.sub("", _MODIFIER_CLASS.sub("", names)).strip()
    word_sets = [set(re.findall("[a-z]+", name)) for name in names.split()]
    words = set().union(*word_sets)
    unambiguous = set().union(
        *(
            word_set
            for word_set in word_sets
            if word_set - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
        )
    )
    has_boilerplate_substring = bool(_BOILERPLATE_SUBSTRINGS.search(names))
    return _TagHints(
        label=(
            f"{tag}.{names}".encode()
            if tag in _CONTAINER_TAGS or tag in _BLOCK_TAGS and names
            else b""
        ),
        is_main="main" in (tag, role),
        is_article="article" in (tag, role),
        is_header=tag == "header"
        or tag in _CONTAINER_TAGS
        and bool(words & _HEADER_WORDS),
        is_furniture=is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        names_article=bool(words & _ARTICLE_WORDS),
        names_intruder=bool(unambiguous & _INTRUSIVE_CONTENT_WORDS),
        names_furniture=has_boilerplate_substring
        or bool(unambiguous & _BOILERPLATE_WORDS),
        hints_furniture=has_boilerplate_substring or bool(words & _BOILERPLATE_WORDS),
    )


class _BlockParser:
    """Tracks the stack of open elements and buffers text since the last block boundary."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.blocks: list[Block] = []
        self._stack = [_Element()]
        self._open = defaultdict(int)
        self._pieces: list[str] = []
        self._holder = self._stack[0]
        self._link_length = 0
        self._shared_depth = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._stack[-1].block_tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
            self._push(tag, attributes)
        elif tag not in _IGNORED_TAGS and not (attributes[-1:] == "/" and tag != "a"):
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        while self._open[tag]:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._stack) - 1)
            if closed_tag == tag:
                break

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not self._pieces or self._holder.is_furniture and not element.is_furniture:
            if text.isspace():
                return
            self.end_block()
            self._holder = element
        elif element.is_furniture and not self._holder.is_furniture:
            return
        if "&#" in text:
            text = _OVERLONG_REFERENCE.sub(r"\1", text)
        self._pieces.append(unescape(text))
        if self._open["a"]:
            self._link_length += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._holder
            is_link_dense = 3 * self._link_length >= 2 * len(text)
            self.texts.append(text)
            self.blocks.append(
                Block(
                    element.place,
                    element.box_depth,
                    self._shared_depth,
                    element.article_depth or element.main_depth,
                    (
                        int(element.block_tag[1])
                        if element.block_tag in _HEADING_TAGS
                        else 0
                    ),
                    element.is_furniture
                    or element.is_suspect
                    or element.is_doubtful
                    and is_link_dense,
                    is_link_dense,
                )
            )
            self._shared_depth = len(self._stack) - 1
        self._pieces, self._link_length = [], 0

    def _push(self, tag: str, attributes: str) -> None:
        """Classify an element and push it onto the stack.

        Forms and class words only flag boilerplate provisionally (``is_suspect``), since the element
        may wrap the whole page. Inside an article, only unambiguous ad and comment names count.
        Other boilerplate class words are a weak signal (``is_doubtful``) that removes link-dense
        blocks. Prose in those elements is removed only if it recurs across the host.
        """
        hints = _get_tag_hints(tag, attributes)
        is_block = tag in _BLOCK_TAGS
        is_page_section = hints.is_header or tag in ("nav", "article")
        is_headline = tag == "h1" and not self._stack[-1].is_furniture
        if hints.is_main or is_headline or is_page_section and self._open["form"]:
            self._clear_suspicion()
        parent, depth = self._stack[-1], len(self._stack)
        in_article = parent.article_depth or parent.main_depth or hints.names_article
        # Ignore names on headings (derived from their text) and inside code (syntax highlighting).
        is_content = hints.is_main or tag in _HEADING_TAGS or self._open["code"]
        in_explicit_article = parent.article_depth or hints.is_article
        has_boilerplate_name = (
            hints.names_intruder if in_explicit_article else hints.names_furniture
        )
        is_suspect = tag == "form" or has_boilerplate_name and not is_content
        has_weak_signal = parent.is_doubtful or is_block and hints.hints_furniture
        is_boilerplate = (
            hints.is_furniture
            or hints.is_header
            and not in_article
            or is_suspect
            and not is_block
        )
        self._open[tag] += 1
        self._stack.append(
            _Element(
                tag,
                tag if is_block else parent.block_tag,
                crc32(hints.label, parent.place),
                depth if tag in _CONTAINER_TAGS else parent.box_depth,
                parent.article_depth or (depth if hints.is_article else 0),
                parent.main_depth or (depth if hints.is_main else 0),
                parent.is_furniture or is_boilerplate,
                parent.is_suspect or is_suspect,
                has_weak_signal and not (hints.is_main or hints.is_article),
            )
        )

    def _clear_suspicion(self) -> None:
        for depth in reversed(range(len(self._stack))):
            if not self._stack[depth].is_suspect:
                break
            self._stack[depth] = self._stack[depth]._replace(is_suspect=False)
