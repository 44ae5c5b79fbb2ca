"""Split an HTML page into text blocks annotated with features of the surrounding markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Block-level elements, which start a new block, and void elements, which have no content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    tag: peers
    for peers in (("a",), ("li",), ("dd", "dt"), ("td", "th"))
    for tag in peers
}

# Tags and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav noscript select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disclaimer footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Tags (with their scores) and class/id/role keywords that indicate article content.
_ARTICLE_TAGS = {"article": 3, "main": 2}
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Names such as ``has-sidebar`` or ``tag-social`` describe the page rather than the element they are set on.
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

# Every alternative also terminates at end of input, so unclosed markup is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Python rejects integer strings with thousands of digits, and references this long are not valid characters anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A text block and its markup features.

    ``heading`` is the heading level (1-6, or 0 for none), ``article`` is an article score from 0 to 3,
    ``furniture`` flags boilerplate, and ``parent`` identifies the enclosing element.
    """

    text: str
    link_chars: int
    heading: int
    article: int
    furniture: bool
    parent: int


class _Element(NamedTuple):
    tag: str = ""
    link: bool = False
    heading: int = 0
    article: int = 0
    marked: bool = False
    form: bool = False
    header: bool = False
    block: int = -1
    parent: int = -1

    @property
    def furniture(self) -> bool:
        return self.marked or self.form


def split_blocks(page: str) -> Iterator[Block]:
    """Yield non-empty text blocks in document order, with scripts, styles, comments and tags stripped."""
    runs = []
    for text, element in _iter_text_runs(page):
        if text is not None:
            runs.append(
                (html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text)), element)
            )
        elif runs:
            yield from _merge_text_runs(runs)
            runs = []


def _merge_text_runs(runs: list[tuple[str, _Element]]) -> Iterator[Block]:
    # Drop inline boilerplate, such as a button, but keep the surrounding text.
    if any(text.strip() and not element.furniture for text, element in runs):
        runs = [(text, element) for text, element in runs if not element.furniture]
    if text := " ".join("".join(text for text, _ in runs).split()):
        link_chars = sum(
            len(" ".join(text.split())) for text, element in runs if element.link
        )
        first = next(element for text, element in runs if text.strip())
        # Within an article's header, only the headings count as content.
        is_boilerplate = first.furniture or (first.header and not first.heading)
        yield Block(
            text, link_chars, first.heading, first.article, is_boilerplate, first.parent
        )


def _iter_text_runs(page: str) -> Iterator[tuple[str | None, _Element]]:
    """Yield each text run with its innermost element. A text of ``None`` marks a block boundary."""
    stack = [_Element()]
    open_tags = Counter()
    offset = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > offset:
            yield page[offset : match.start()], stack[-1]
        offset, tag = match.end(), (match["tag"] or "").lower()
        if tag in _BLOCK_TAGS or tag == "br":
            yield " " if tag == "br" else None, stack[-1]
        if match["closes"]:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag == "svg" and match["attributes"].endswith("/"))
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if stack[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                close_tag(stack[-1].tag)
            stack.append(
                _create_child_element(
                    stack[-1], tag, match["attributes"], match.start()
                )
            )
            open_tags[tag] += 1
    yield page[offset:], stack[-1]
    yield None, stack[-1]


def _create_child_element(
    parent: _Element, tag: str, raw_attributes: str, offset: int
) -> _Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    keywords = (
        set()
        if tag in ("html", "body", "main")
        else _extract_attribute_keywords(attributes)
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_header = tag == "header" or "header" in keywords
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return _Element(
        tag,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=(
            int(tag[1])
            if tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            else parent.heading
        ),
        article=max(
            parent.article,
            _ARTICLE_TAGS.get(tag, 0),
            not keywords.isdisjoint(_ARTICLE_KEYWORDS),
        ),
        marked=is_boilerplate
        or (is_header and not parent.article)
        or (parent.marked and tag != "main"),
        # Some sites wrap the whole page in one form.
        form=tag == "form" or (parent.form and tag not in _ARTICLE_TAGS),
        header=parent.header or is_header,
        block=offset if tag in _BLOCK_TAGS else parent.block,
        parent=parent.block if tag in _BLOCK_TAGS else parent.parent,
    )


def _extract_attribute_keywords(attributes: dict[str, str]) -> set[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized_names = (re.findall("[a-z]+", name) for name in names)
    return {
        word
        for words in tokenized_names
        if _MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words
    }
