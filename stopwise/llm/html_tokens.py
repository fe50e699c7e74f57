"""Tokenizes HTML, even if malformed, into tags and text runs, each with its context in the page."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

from stopwise.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Block elements start a new line of text; inline elements do not.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_INLINE_TAGS = frozenset(
    "a b button cite code em font i img input label mark q small span strong sub sup time u".split()
)
# Void elements have no content. Implicitly closed elements end at the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Elements whose content is not rendered as text.
_NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)

# Boilerplate surrounds or interrupts the main content. It is detected by tag name, or by class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe".split()
)
# Names containing these modifiers, such as has-sidebar, describe the page or its topic rather than boilerplate.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
# Every alternative also matches at end of input, so unterminated markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    rf"<(?:(/?)([a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.I | re.S | re.A,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I | re.A)
    for name in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")


class TokenContext(NamedTuple):
    """Whether a token is inside a link, boilerplate, ``article`` or ``main``, and its enclosing block tag."""

    linked: bool = False
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    block: str = "body"


class Token(NamedTuple):
    """Either an opening or closing ``tag``, or a run of ``text`` with character references decoded."""

    tag: str
    text: str
    setting: TokenContext


def tokenize_html(page: str) -> list[Token]:
    """Tokenize a page in one pass, skipping comments and non-rendered elements. Uncommon tags map to ``other``."""
    tokens = []
    open_elements = _OpenElementStack()
    pos = 0
    while pos < len(page):
        markup = _MARKUP_PATTERN.search(page, pos)
        start = markup.start() if markup else len(page)
        if start > pos:
            tokens.append(
                Token("", _decode_entities(page[pos:start]), open_elements.setting)
            )
        if not markup:
            break
        pos = markup.end()
        closing, name, attributes = markup.groups("")
        name = name.lower()
        if name in _END_TAG_PATTERNS:
            if not closing and not attributes.endswith("/"):
                pos = _END_TAG_PATTERNS[name].search(page, pos).start()
        elif name:
            context = (
                open_elements.close(name)
                if closing
                else open_elements.open(name, attributes)
            )
            tokens.append(
                Token(
                    name if name in BLOCK_TAGS or name in _INLINE_TAGS else "other",
                    "",
                    context,
                )
            )
    return tokens


class _OpenElementStack:
    """Tracks the currently open elements. Opening or closing an element returns its parent's context."""

    def __init__(self) -> None:
        self.setting = TokenContext()
        self._stack: list[tuple[str, TokenContext]] = []
        self._counts: Counter[str] = Counter()

    def open(self, name: str, attributes: str) -> TokenContext:
        if name in _VOID_TAGS:
            return self.setting
        if name in BLOCK_TAGS and self.setting.block == "p":
            self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self.setting.block == name:
            self.close(name)
        parent_context = self.setting
        self._stack.append((name, parent_context))
        self._counts[name] += 1
        is_boilerplate = (
            parent_context.furniture
            or name in _BOILERPLATE_TAGS
            or _has_boilerplate_attributes(attributes)
        )
        self.setting = TokenContext(
            parent_context.linked or name == "a",
            is_boilerplate and name not in ("html", "body", "main"),
            parent_context.in_article or name == "article",
            parent_context.in_main or name == "main",
            name if name in BLOCK_TAGS else parent_context.block,
        )
        return parent_context

    def close(self, name: str) -> TokenContext:
        while self._counts[name]:
            closed_name, self.setting = self._stack.pop()
            self._counts[closed_name] -= 1
            if closed_name == name:
                break
        return self.setting


def _has_boilerplate_attributes(attributes: str) -> bool:
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if key == "hidden":
            return True
        for name in value.split() if key in ("class", "id", "role") else ():
            parts = re.findall("[a-z]+", name)
            if _MODIFIER_NAMES.isdisjoint(parts) and not _BOILERPLATE_NAMES.isdisjoint(
                parts
            ):
                return True
    return False


def _decode_entities(text: str) -> str:
    """Decode HTML character references, truncating decimal ones to eight significant digits.

    Python rejects integer strings with thousands of digits. Any eight-digit value is already an invalid
    code point, so truncation does not change the result.
    """
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
