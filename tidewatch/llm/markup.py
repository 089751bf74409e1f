"""Tokenise HTML into a flat sequence of tags and text runs, each with a feature for scoring."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import log
from typing import NamedTuple

# HTML tag names, grouped by their role in a page.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = set("blockquote br figcaption figure h1 h2 h3 h4 h5 h6 p pre".split())
LISTING_TAGS = set("caption dd dl dt li ol table tbody td tfoot th thead tr ul".split())
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = set("dd dt li p td th".split())
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header label menu nav select svg".split()
)
# Keywords in class, id and role attributes that indicate boilerplate or an article.
BOILERPLATE_HINT = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|footer|header|masthead|menu|modal|nav(?:bar"
    r"|igation)?|newsletter|notice|pagination|popup|promo|related|replies|share|sidebar|social"
    r"|sponsor\w*|subscribe|widget)(?![a-z])"
)
ARTICLE_HINT = re.compile(
    r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)
BOILERPLATE_WORD = "furniture word"
WORD_KINDS = ("word", "link", BOILERPLATE_WORD)
# When locating the main text, word counts are divided by this for each enclosing boilerplate level.
BOILERPLATE_DISCOUNT = 3
LINK_CONTEXT_KINDS = {"word": "link", "inline": "menu", "listing": "menu"}

_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]{0,4096}+"|=\s*+'[^']{0,4096}+'|[^>])*+"""
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|<(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?",
    re.IGNORECASE | re.DOTALL,
)
HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none"""
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag or text run, scored as ``count`` times the weight of its ``(kind, zone)`` feature."""

    feature: tuple[str, str]
    count: int
    block: int
    text: str = ""

    @property
    def is_furniture_word(self) -> bool:
        return self.feature[0] == BOILERPLATE_WORD


class _Article(NamedTuple):
    """An article container, identified by tag name if ``is_sure``, else by an attribute hint."""

    offset: int
    is_sure: bool


@dataclass(eq=False, slots=True)
class _BoilerplateCandidate:
    """A possible boilerplate element, with its indicators (``signs``) and candidate nesting depth."""

    outer: _BoilerplateCandidate | None
    depth: int
    signs: tuple[str, ...]


class _Element(NamedTuple):
    """An open element, with its innermost article and boilerplate candidate (``suspect``).

    ``is_set_apart`` means it is hidden or inside an element such as ``nav``, whose tag name alone
    separates it from the main text. A ``form`` tag or a class keyword is not sufficient.
    """

    name: str = ""
    article: _Article | None = None
    is_link: bool = False
    is_furniture: bool = False
    suspect: _BoilerplateCandidate | None = None
    is_set_apart: bool = False


def tokenise(page: str, use_landmarks: bool = True) -> list[Token]:
    """Tokenise a page, tolerating malformed HTML. Boilerplate emits only its outer tags and words.

    A token's zone is ``inside`` or ``outside`` the main article, or ``unmarked`` if there is none.
    If ``use_landmarks`` is false, article and boilerplate markers are ignored. In blocks that are
    mostly links, words are reclassified as ``link``, and inline and listing tags as ``menu``.
    """
    events = list(_events(page, use_landmarks))
    if wrappers := _find_content_wrappers(events):
        events = _events(page, use_landmarks, wrappers)

    raw_tokens, block = [], 0
    net_link_words = Counter()
    article_word_counts = Counter()
    for kind, text, parent in events:
        prev_block = block
        block = block + (kind not in ("word", BOILERPLATE_WORD, "inline"))
        count = len(text.split())
        if kind == "word":
            net_link_words[block] += count if parent.is_link else -count
            article_word_counts[parent.article] += 0 if parent.is_link else count
        raw_tokens.append((kind, text, count, parent.article, prev_block, block))

    main_article = _find_main_article(article_word_counts)
    tokens = []
    for kind, text, count, article, prev_block, block in raw_tokens:
        zone = (
            "unmarked"
            if main_article is None
            else "inside" if article == main_article else "outside"
        )
        if net_link_words[prev_block] > 0 or net_link_words[block] > 0:
            kind = LINK_CONTEXT_KINDS.get(kind, kind)
        tokens.append(
            Token((kind, zone), count if kind in WORD_KINDS else 1, block, text)
        )
    return tokens


def _find_content_wrappers(events: Iterable[tuple[str, str, _Element]]) -> set[tuple]:
    """Return ``(depth, signs)`` for boilerplate candidates that actually wrap the main text.

    The main text is located by the highest non-link word count, discounted per nesting level.
    """
    word_counts = Counter()
    for _, text, parent in events:
        if text and not (parent.is_link or parent.is_set_apart):
            word_counts[parent.suspect] += len(text.split())

    def score_candidate(candidate: _BoilerplateCandidate | None) -> float:
        return log(word_counts[candidate]) - (
            candidate.depth if candidate else 0
        ) * log(BOILERPLATE_DISCOUNT)

    wrappers = set()
    wrapper = max(+word_counts, key=score_candidate, default=None)
    while wrapper:
        wrappers.add((wrapper.depth, wrapper.signs))
        wrapper = wrapper.outer
    return wrappers


def _find_main_article(word_counts: Counter) -> _Article | None:
    """Return the article with the most words. Hint-only articles need 25% of the page's words."""
    min_words = word_counts.total() / 4
    candidates = [
        article
        for article in +word_counts
        if article and (article.is_sure or word_counts[article] >= min_words)
    ]
    return max(candidates, key=word_counts.get, default=None)


def extract_text_blocks(tokens: Sequence[Token]) -> dict[int, str]:
    """Map block index to whitespace-normalised text, omitting boilerplate and empty blocks."""
    text_tokens = (
        token for token in tokens if token.text and not token.is_furniture_word
    )
    text_by_block = {
        block: " ".join("".join(token.text for token in block_tokens).split())
        for block, block_tokens in groupby(text_tokens, key=lambda token: token.block)
    }
    return {block: text for block, text in text_by_block.items() if text}


def _events(
    page: str, use_landmarks: bool, wrappers: Container[tuple] = ()
) -> Iterator[tuple[str, str, _Element]]:
    """Yield ``(kind, decoded text, parent element)`` for all text and for tags outside boilerplate."""
    stack = [_Element()]
    open_tag_counts = Counter()
    offset = 0
    for tag in MARKUP_PATTERN.finditer(page):
        parent = stack[-1]
        if offset < tag.start():
            yield _make_text_event(page[offset : tag.start()], parent)
        offset = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        element = parent
        if not tag["slash"]:
            if name == parent.name and name in IMPLICITLY_CLOSED_TAGS:
                open_tag_counts[stack.pop().name] -= 1
                parent = stack[-1]
            element = parent._replace(name=name, is_link=parent.is_link or name == "a")
            if use_landmarks:
                element = _with_landmarks(
                    element, tag["attributes"].lower(), tag.start(), wrappers
                )
            if name not in VOID_TAGS and not tag[0].endswith(
                (" /", '"/', "'/", f"{name}/"), 0, -1
            ):
                stack.append(element)
                open_tag_counts[name] += 1
        elif open_tag_counts[name]:
            while (element := stack.pop()).name != name:
                open_tag_counts[element.name] -= 1
            open_tag_counts[name] -= 1
            parent = stack[-1]
        if not (parent.is_furniture and element.is_furniture):
            yield _classify_tag(name, element), "", parent
    yield _make_text_event(page[offset:], stack[-1])


def _make_text_event(text: str, parent: _Element) -> tuple[str, str, _Element]:
    return (
        BOILERPLATE_WORD if parent.is_furniture else "word",
        _unescape_html(text),
        parent,
    )


def _unescape_html(text: str) -> str:
    """Unescape HTML, first replacing invalid overlong numeric references that Python can reject."""
    return html.unescape(
        OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _with_landmarks(
    element: _Element, attributes: str, offset: int, wrappers: Container[tuple]
) -> _Element:
    """Annotate a newly opened element with its article and boilerplate state.

    ``main`` is never boilerplate, even inside a page-wide form or wrapper.
    """
    name = element.name
    article = element.article
    outer = element.suspect
    if name == "main":
        return _Element(name, _Article(offset, is_sure=True))
    if name == "article":
        element = element._replace(is_set_apart=False)
    if name in ("html", "body"):
        return element
    hint_text = " ".join(HINT_ATTRIBUTE_PATTERN.findall(attributes))
    hints = BOILERPLATE_HINT.findall(hint_text)
    is_hidden = bool(HIDDEN_PATTERN.search(attributes))
    if name in BOILERPLATE_TAGS or hints or is_hidden:
        if (
            article is not None
            and article.is_sure
            and "header" in f"{name} {hint_text}"
        ):
            return element
        indicators = (name, "hidden") if is_hidden else (name, *hints)
        candidate = _BoilerplateCandidate(
            outer, outer.depth + 1 if outer else 1, indicators
        )
        is_excluded = (
            element.is_set_apart
            or is_hidden
            or (name in BOILERPLATE_TAGS and name != "form")
        )
        is_boilerplate = (
            element.is_furniture or (candidate.depth, indicators) not in wrappers
        )
        element = _Element(
            name, article, element.is_link, is_boilerplate, candidate, is_excluded
        )
    if element.is_furniture:
        return element
    has_article_hint = (
        article is None
        and name in ("div", "section", "td")
        and ARTICLE_HINT.search(hint_text)
    )
    if name == "article" or has_article_hint:
        return element._replace(article=_Article(offset, is_sure=not has_article_hint))
    return element


def _classify_tag(name: str, element: _Element) -> str:
    if name in INLINE_TAGS:
        return "inline"
    if element.is_furniture:
        return "furniture"
    return (
        "prose"
        if name in PROSE_TAGS
        else "listing" if name in LISTING_TAGS else "layout"
    )
