"""Tokenize possibly malformed HTML into a balanced stream of block tags and text blocks."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements, grouped by their effect on text flow.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("br hr body html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noframes|noscript|script|style|textarea|title"
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}
_MAX_DEPTH = 100

_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>{_RAW_TEXT_TAGS})(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}|(?<=\w{4})[-_]\d+")


class StartTag(NamedTuple):
    """The start of a block element. `names` holds its classes, ID and role, with serial numbers stripped."""

    tag: str
    names: tuple[str, ...]


class EndTag(NamedTuple):
    """The end of the innermost open block element."""

    tag: str


class Text(NamedTuple):
    """Non-empty text between block tags or line breaks, with entities decoded and whitespace collapsed."""

    text: str
    link_chars: int


Token = StartTag | EndTag | Text


def tokenize(html: str) -> list[Token]:
    """Tokenize an HTML page in linear time.

    Inline markup, comments, scripts, styles, controls and hidden elements emit no tokens. Missing end tags are
    inserted. Unmatched end tags and elements nested more than 100 levels deep only end the current text block.
    """
    tokenizer, position = _Tokenizer(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            tokenizer.add_text(html[position : markup.start()])
        position = markup.end()
        is_end, tag, attributes = markup.group("end", "tag", "attributes")
        if is_end:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
    tokenizer.add_text(html[position:])
    return tokenizer.finish()


class _Element(NamedTuple):
    tag: str
    is_unread: bool
    has_token: bool


class _Tokenizer:
    def __init__(self):
        self._tokens: list[Token] = []
        self._open = [_Element("", is_unread=False, has_token=False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw_text: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += len(self._pieces[-1]) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_text()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            # Inline elements are tracked only between the start and end tags of a hidden or skipped one.
            may_be_hidden = "hidden" in attributes or "none" in attributes
            should_skip = (
                tag in _SKIPPED_TAGS
                or self._open_tags[tag]
                or (may_be_hidden and _parse_attributes(attributes)[1])
            )
            if should_skip and not attributes.endswith("/"):
                self._push(_Element(tag, is_unread=True, has_token=False))

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_text()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._pop()

    def finish(self) -> list[Token]:
        while len(self._open) > 1:
            self._pop()
        self._end_text()
        return self._tokens

    def _start_block(self, tag: str, names: tuple[str, ...], is_hidden: bool) -> None:
        self._end_text()
        while self._open[-1].tag == "p" or self._open[-1].tag in _CLOSED_BY.get(
            tag, ()
        ):
            self._pop()
        should_skip = is_hidden or self._open[-1].is_unread
        self._push(
            _Element(
                tag,
                should_skip,
                has_token=not should_skip and len(self._open) <= _MAX_DEPTH,
            )
        )
        if self._open[-1].has_token:
            self._tokens.append(StartTag(tag, names))

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.has_token:
            self._end_text()
            self._tokens.append(EndTag(element.tag))

    def _end_text(self) -> None:
        if self._pieces and not self._open[-1].is_unread:
            if text := " ".join("".join(self._pieces).split()):
                self._tokens.append(Text(text, min(self._link_chars, len(text))))
            self._pieces, self._link_chars = [], 0


def _decode_entities(raw_text: str) -> str:
    # Python rejects integer strings with thousands of digits. Such character references are out of range anyway.
    return (
        unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
        if "&" in raw_text
        else raw_text
    )


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, ID and role names, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return tuple(_SERIAL_NUMBER.sub("", names).split()), is_hidden
