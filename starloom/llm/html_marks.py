"""Classify an HTML element's role in the page from its tag and attributes."""

from __future__ import annotations

import re
from enum import IntEnum
from functools import lru_cache

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE_TAGS = frozenset({"html", "body"})
CONTENT_TAGS = frozenset({"article", "main"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Keywords in a class, id or role attribute that identify page sections.
_CONTENT_WORD_PATTERN = re.compile("article|articlebody|entry|main|post|story")
_HEADER_WORD_PATTERN = re.compile("header|masthead")
_BOILERPLATE_WORD_PATTERN = re.compile(
    "(ads?|adsbygoogle|advert.*|alert|alertdialog|aside|banner|breadcrumbs?|comments?|"
    "complementary|consent|contentinfo|cookies?|copyright|crumbs|dialog|discussion|disqus|foot|"
    "footer|gdpr|legal|login|menu|modal|nav|navigation|newsletter|notices?|overlay|pager|"
    "pagination|paywall|popup|promo.*|recommend.*|related|replies|reply|respond|search|share|"
    "sharing|side|signup|social|sponsor.*|subscribe|tags|toolbar|topbar|trending|widgets?)"
    "(area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)
# Tokens after these describe an element's contents or topic, not its role, as in "has-sidebar".
_MODIFIERS = frozenset("category has no tag topic with without".split())
# Classes that common CSS frameworks use to hide an element, and to show it again on wide screens.
_HIDDEN_CLASSES = frozenset(
    "d-none hidden screen-reader-text sr-only visually-hidden".split()
)
_VISIBLE_CLASS_SUFFIXES = ("block", "flex", "grid", "inline")

# Labels of the sections that follow an article, in English, German, French and Spanish.
APPENDIX_LABEL_PATTERN = re.compile(
    r"(\d+ |readers?'? |user |leave a |add a |post a )?"
    r"(comments?|repl(y|ies)|responses|related( \w+s)?|read (also|more|next)|most (read|popular)|"
    r"you (may|might) also like|share this( \w+)?|join the (conversation|discussion)|"
    r"kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class MarkupLabel(IntEnum):
    """An element's role in the page. For nested elements, the highest value takes precedence.

    ``FURNITURE`` is boilerplate, and ``HEADER`` is boilerplate that may contain the headline.
    """

    NONE, CONTENT, HEADER, FURNITURE, HIDDEN = range(5)


@lru_cache(1 << 12)
def mark_of(tag: str, attributes: str) -> MarkupLabel:
    """Return an element's label based only on its start tag."""
    if tag in PAGE_TAGS:
        return MarkupLabel.NONE
    parsed_attrs = {
        name.lower(): "".join(groups)
        for name, *groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in _INVISIBLE_TAGS or _is_hidden(parsed_attrs):
        return MarkupLabel.HIDDEN
    tokens = _extract_name_tokens(tag, parsed_attrs)
    if (
        tag in _BOILERPLATE_TAGS
        or any(map(_BOILERPLATE_WORD_PATTERN.fullmatch, tokens))
        or APPENDIX_LABEL_PATTERN.fullmatch(parsed_attrs.get("aria-label", ""))
    ):
        return MarkupLabel.FURNITURE
    if tag == "header" or any(map(_HEADER_WORD_PATTERN.fullmatch, tokens)):
        return MarkupLabel.HEADER
    if tag in CONTENT_TAGS or any(map(_CONTENT_WORD_PATTERN.fullmatch, tokens)):
        return MarkupLabel.CONTENT
    return MarkupLabel.NONE


def _is_hidden(parsed_attrs: dict[str, str]) -> bool:
    classes = parsed_attrs.get("class", "").split()
    has_visible_class = any(name.endswith(_VISIBLE_CLASS_SUFFIXES) for name in classes)
    return (
        "hidden" in parsed_attrs
        or parsed_attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", "")))
        or not (_HIDDEN_CLASSES.isdisjoint(classes) or has_visible_class)
    )


def _extract_name_tokens(tag: str, parsed_attrs: dict[str, str]) -> list[str]:
    # Skip heading ids: they repeat the heading text and do not indicate the element's role.
    attr_names = ("class", "role", "itemprop") + (() if tag in HEADINGS else ("id",))
    tokens = []
    for name in " ".join(
        parsed_attrs.get(attribute, "") for attribute in attr_names
    ).split():
        for token in map(str.lower, _NAME_TOKEN_PATTERN.findall(name)):
            if token in _MODIFIERS:
                break
            tokens.append(token)
    return tokens
