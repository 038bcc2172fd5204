"""Flattens a web page into text blocks and extracts shallow features from each block and its neighbors.

Word counts and link densities are the features of Kohlschütter et al., "Boilerplate detection using shallow text
features" (2010). They cannot distinguish a one-word paragraph from a menu or a long comment from an article, so a few
flags for a block's location in the page and for common boilerplate phrases are added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "in_margin",
    "in_article",
    "page_has_article",
    "reads_like_notice",
    "precedes_headline",
)

# HTML elements that do not end a block, that have no content, and whose content is not rendered as text, respectively.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags and class, id or role keywords that identify boilerplate or the main article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_ARTICLE_RANKS = {"main": 2, "article": 3}
# A class such as "has-sidebar" or "tag-cookies" describes an element's state or topic, not its role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Comment and related-content headings, and common notice and ad phrases, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader )?comments|leave a (?:comment|reply)|related (?:articles|posts|stories)|kommentare"
    r"|ähnliche artikel|commentaires|à lire aussi|comentarios|artículos relacionados)[\d\W]*",
    re.IGNORECASE,
)
_NOTICE_PHRASES = (
    "©,advertisement,sponsored,newsletter,use cookies,uses cookies,privacy policy,all rights reserved,"
    "verwendet cookies,datenschutzerklärung,alle rechte vorbehalten,utilise des cookies,politique de confidentialité,"
    "tous droits réservés,utiliza cookies,política de privacidad,todos los derechos reservados"
).split(",")
_MAX_NOTICE_LENGTH = 60


class ElementContext(NamedTuple):
    """State that text inherits from its enclosing elements. ``rank`` is how strongly they mark it as the article."""

    tag: str = ""
    is_unseen: bool = False
    in_link: bool = False
    in_margin: bool = False
    rank: int = 0
    heading: int = 0


class TextBlock(NamedTuple):
    """A run of text between two block-level tags, with whitespace collapsed."""

    text: str
    n_words: int
    link_density: float
    place: ElementContext


class _BlockParser(HTMLParser):
    """Collects text blocks. An unclosed element ends with its parent, and an unclosed paragraph at the next block."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [ElementContext()]
        self._n_open = Counter()
        self._runs: list[tuple[str, ElementContext]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a" or tag == self._open[-1].tag == "li":
            self.handle_endtag(tag)
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].is_unseen
        ):
            self.end_block()
            if tag not in _VOID_TAGS:
                self.handle_endtag("p")
        if tag not in _VOID_TAGS:
            self._open.append(_child_context(self._open[-1], tag, dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._open[-1].is_unseen:
            self.end_block()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            self._n_open[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._runs.append((data, self._open[-1]))

    def end_block(self) -> None:
        """Flush the current block, which inherits the context of its longest text run."""
        runs, self._runs = self._runs, []
        if runs and (words := "".join(data for data, _ in runs).split()):
            n_link_words = sum(
                len(data.split()) for data, context in runs if context.in_link
            )
            context = max(runs, key=lambda run: len(run[0].strip()))[1]
            self.blocks.append(
                TextBlock(
                    " ".join(words),
                    len(words),
                    min(n_link_words / len(words), 1.0),
                    context,
                )
            )


def _child_context(
    parent: ElementContext, tag: str, attrs: dict[str, str | None]
) -> ElementContext:
    names = set()
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
    if tag not in ("html", "body") and (
        attr_text := " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    ):
        names = {
            part.lower() for part in _NAME_PART.findall(_STATE_CLASS.sub("", attr_text))
        }
    in_boilerplate = (
        parent.in_margin
        or tag in _BOILERPLATE_TAGS
        or not names.isdisjoint(_BOILERPLATE_NAMES)
    )
    # Some pages wrap everything in a form, and an article's headline is often inside its header.
    if tag == "main" or tag == "h1" and parent.tag == "header" and parent.rank:
        in_boilerplate = False
    rank = max(
        parent.rank,
        _ARTICLE_RANKS.get(tag, 0),
        int(not names.isdisjoint(_ARTICLE_NAMES)),
    )
    in_link = parent.in_link or tag == "a" and "href" in attrs
    heading = _HEADING_LEVELS.get(tag, parent.heading if tag in _INLINE_TAGS else 0)
    return ElementContext(
        tag,
        parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
        in_link,
        in_boilerplate,
        rank,
        heading,
    )


def flatten(html: str) -> list[TextBlock]:
    """Return a page's visible text blocks in document order, with character references decoded."""
    parser = _BlockParser()
    # Older parsers raise on an unknown marked section, and all raise on a numeric reference with thousands of digits.
    parser.feed(
        re.sub(r"&#\d{100,};?", "\ufffd", html.removeprefix("\ufeff")).replace(
            "<![", "<! ["
        )
    )
    parser.close()
    parser.end_block()
    return parser.blocks


def extract_block_features(blocks: list[TextBlock]) -> np.ndarray:
    """Return one row of ``FEATURES`` per block. The article is the content with the highest nonzero rank, if any."""
    content_contexts = {
        i: block.place for i, block in enumerate(blocks) if not block.place.in_margin
    }
    max_rank = max((context.rank for context in content_contexts.values()), default=0)
    headline_idx = next(
        (i for i, context in content_contexts.items() if context.heading == 1), 0
    )
    padded_stats = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = []
    for i, (block, in_boilerplate) in enumerate(zip(blocks, _flag_boilerplate(blocks))):
        flags = (
            in_boilerplate,
            block.place.rank >= max_rank > 0,
            max_rank > 0,
            _is_notice(block),
            i < headline_idx,
        )
        rows.append(
            (*padded_stats[i + 1], *padded_stats[i], *padded_stats[i + 2], *flags)
        )
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _flag_boilerplate(blocks: list[TextBlock]) -> Iterator[bool]:
    """Yield whether each block is inside a boilerplate element or a section under a heading such as "Comments".

    Such a section ends at the next heading of the same or a higher level, or at a block with a higher article rank.
    """
    section_start = None
    for text, _, _, context in blocks:
        if section_start and (
            0 < context.heading <= section_start.heading
            or context.rank > section_start.rank
        ):
            section_start = None
        if (
            not section_start
            and context.heading > 1
            and not context.in_margin
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            section_start = context
        yield context.in_margin or section_start is not None


def _is_notice(block: TextBlock) -> bool:
    text = block.text.lower() if block.n_words <= _MAX_NOTICE_LENGTH else ""
    return any(phrase in text for phrase in _NOTICE_PHRASES)
