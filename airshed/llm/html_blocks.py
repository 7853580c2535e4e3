"""Parsing of an HTML page into text blocks, each with its enclosing container.

The parser makes a single lenient pass over the tags and keeps only containers, so it tolerates unclosed and stray tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text extraction. All others, such as `b` and `span`, are treated as inline.
_CONTAINER_TAGS = {"article", "main", "div", "section", "td", "center"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "dialog",
    "button",
    "select",
    "svg",
    "video",
}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _PROSE_TAGS
    | {
        "nav",
        "menu",
        "header",
        "footer",
        "aside",
        "form",
        "dialog",
        "details",
        "summary",
    }
)
_BLOCK_TAGS |= {
    "br",
    "hr",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "caption",
    "tr",
    "th",
}
_BLOCK_TAGS |= {"figure", "figcaption", "address"}
_UNTRACKED_TAGS = {
    "html",
    "head",
    "body",
    "meta",
    "link",
    "base",
    "br",
    "hr",
    "wbr",
    "img",
    "input",
    "source",
    "col",
}
_IMPLICITLY_CLOSED_TAGS = {"a", "li", "dt", "dd", "td", "th", "tr"}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(?P<unseen>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)
        |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?:nav|navbar|navigation|menus?|menubar|breadcrumbs?|pagination|pager
        |masthead|header|footer|contentinfo|sidebar|complementary|widgets?|related|share|sharing|social
        |banner|notices?|alert|cookies?|consent|popup|modal|dialog|newsletter|subscribe|signup|login
        |ads?|adverts?|advertisement|advertising|sponsor|sponsored|promo
        |comments?|commentlist|reply|replies|respond|responses|discussion)(?![a-z])""",
    re.VERBOSE,
)
# Modifier classes describe a page's state or topic rather than the element's purpose.
_MODIFIER_NAME = re.compile(r"^(?:tag|category|is)[-_]|(?<![a-z])(?:has|with|no)[-_]")
_ARTICLE_STEP = re.compile(r"article|main|post|entry|story")
# `unescape` raises on a numeric character reference with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_MAX_LITERAL_PATH_STEPS = 32


@dataclass(slots=True, eq=False, repr=False)
class Container:
    """An element that groups blocks. The default instance represents the page root.

    `path` has one step per container from the root to this one: `div.story` if it has class, id or role names, which
    siblings may share, otherwise `div[2]`. Steps beyond `_MAX_LITERAL_PATH_STEPS` are collapsed into a chained hash,
    so deep paths remain distinct and bounded in length.
    """

    parent: Container | None = None
    tag: str = ""
    path: str = "/"
    depth: int = 0
    in_article: bool = False


class Block(NamedTuple):
    """A text block and its innermost `container`. `weight` is the text length minus a penalty for link text."""

    container: Container
    text: str
    weight: int
    is_headline: bool
    is_bare_link: bool


@dataclass(slots=True)
class _Element:
    tag: str
    container: Container
    furniture: str | None
    in_link: bool
    prose: str | None


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, excluding boilerplate such as menus, adverts and comments."""
    blocks, fragments, link_chars = [], [], 0
    stack, open_counts, sibling_counts = (
        [_Element("", Container(), None, False, None)],
        Counter(),
        Counter(),
    )

    def flush_block() -> None:
        nonlocal link_chars
        text = " ".join("".join(fragments).split())
        if text:
            container, prose_tag, weight = (
                stack[-1].container,
                stack[-1].prose,
                max(len(text) - 2 * link_chars, 0),
            )
            blocks.append(
                Block(
                    container,
                    text,
                    weight,
                    prose_tag == "h1",
                    not prose_tag and link_chars > 0.7 * len(text),
                )
            )
        fragments.clear()
        link_chars = 0

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    parts = _MARKUP.split(html) + [None] * _MARKUP.groups
    for text, _, closing_slash, tag, attributes in zip(
        *[iter(parts)] * (_MARKUP.groups + 1)
    ):
        if text and not stack[-1].furniture:
            fragments.append(
                unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
                if "&" in text
                else text
            )
            if stack[-1].in_link:
                link_chars += len(fragments[-1].strip()) + 1
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and fragments:
            flush_block()
        if closing_slash:
            close_tag(tag)
        elif tag not in _UNTRACKED_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            stack.append(_open_element(stack[-1], tag, attributes, sibling_counts))
            open_counts[tag] += 1
    flush_block()
    return blocks


def _open_element(
    parent: _Element, tag: str, attributes: str, sibling_counts: Counter
) -> _Element:
    """Create a child element of `parent`. Its path step omits names containing digits, which vary between pages."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # A heading's id just repeats its text, and classes inside a code block are only for syntax highlighting.
    name_attrs = (
        ()
        if parent.prose == "pre"
        else ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(attrs.get(attribute, "") for attribute in name_attrs).split()
    names = [
        re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()
        for name in names
        if not _MODIFIER_NAME.search(name)
    ]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    container = parent.container
    boilerplate_type = (
        "hidden" if is_hidden else _classify_boilerplate(parent, tag, names)
    )
    if tag in _CONTAINER_TAGS and not boilerplate_type and (names or tag != "section"):
        step = ".".join(
            [
                tag,
                *sorted(
                    {name for name in names if re.fullmatch(r"[a-z_-]{1,40}", name)}
                )[:4],
            ]
        )
        if step == tag:
            sibling_counts[container, tag] += 1
            step += f"[{sibling_counts[container, tag]}]"
        container = _create_child_container(container, tag, step)
    prose_tag = tag if tag in _PROSE_TAGS else parent.prose
    return _Element(
        tag, container, boilerplate_type, parent.in_link or "href" in attrs, prose_tag
    )


def _create_child_container(parent: Container, tag: str, step: str) -> Container:
    path = f"{parent.path.rstrip('/')}/{step}"
    if parent.depth >= _MAX_LITERAL_PATH_STEPS:
        path = f"{parent.path.partition('/#')[0]}/#{blake2b(path.encode(), digest_size=16).hexdigest()}"
    return Container(
        parent,
        tag,
        path,
        parent.depth + 1,
        parent.in_article or bool(_ARTICLE_STEP.search(step)),
    )


def _classify_boilerplate(parent: _Element, tag: str, names: list[str]) -> str | None:
    """Return the element's own or inherited boilerplate type, or None if it is content.

    Inheritance has exceptions because some sites wrap a whole page in a form or a misleadingly named element, and an
    article's own header contains its headline.
    """
    if tag == "main" or parent.furniture == "form" and tag == "article":
        return None
    if parent.furniture:
        is_headline = parent.furniture == "header" and tag == "h1"
        is_article_headline = is_headline and parent.container.in_article
        return None if is_article_headline else parent.furniture
    if tag in _BOILERPLATE_TAGS:
        return tag
    name_match = _BOILERPLATE_NAME.search(" ".join(names)) if names else None
    return name_match and name_match[0]
