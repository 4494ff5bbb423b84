"""Main content extraction from web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to ancestors with decreasing weight. Each
container's score is discounted by its link density. The top-scoring container is selected, along with siblings that
score high enough or look like prose.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Set
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from spanloom.functions.columns import ColumnOrName
from spanloom.llm.tasks import annotate_texts

# HTML tags by category: void, raw text, heading, paragraph-level and block-level.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset("iframe noscript script style textarea title".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html
    main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
NOTICE_ROLES = frozenset(
    "alert alertdialog dialog menubar search status tooltip".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo sponsor sponsored".split()
)
# Sentinel hint for hidden elements. It cannot collide with a class or id keyword.
HIDDEN = "(hidden)"
BOILERPLATE_WORDS = (
    ADVERT_WORDS
    | {HIDDEN}
    | frozenset(
        """banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    related replies reply respond share sharing sidebar social subscribe toolbar widget""".split()
    )
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Boilerplate markers that sites also use on page-level wrappers.
LAYOUT_MARKERS = frozenset({"form", "sidebar", HIDDEN})

# Fraction of a paragraph's score propagated to each ancestor, starting with its parent.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
MIN_PARAGRAPH_CHARS = 25
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5
# A block with at least this many links and no unlinked words is treated as a menu, even inside a paragraph.
MIN_MENU_LINKS = 3

# Every alternative can also terminate at the end of input, so malformed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's topic, surrounding layout or enabled features rather than its role.
_INDIRECT_HINT = re.compile(
    r"(?<![\w-])(?:(?:tag|category|has|no|with|without)-\S*|\w+-(?:open|closed|enabled|disabled)(?![\w-]))"
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(?:reader |user )?(?:comments?|reply|replies|responses?|kommentare?|commentaires?|comentarios?)"
    r"( \(\d+\))?:?",
    re.IGNORECASE,
)
# Truncate to eight digits, already outside the Unicode range. Python cannot parse integers with thousands of digits.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def extract_main_text(pages: DataFrame, html: ColumnOrName = "html") -> DataFrame:
    """Add a ``text`` column with the main content in document order and whitespace collapsed to single spaces.

    Character references are decoded. Null, empty and boilerplate-only pages yield an empty string. There is no
    limit on page length or nesting depth, and malformed markup is handled with browser-like error recovery.
    """
    return annotate_texts(pages, html, "text string", lambda page: (main_text(page),))


def main_text(html: str) -> str:
    """Extract the main content of a single HTML page."""
    page = _Page(html)
    _mark_comments(page)
    _mark_boilerplate(page)
    blocks = [block for block in page.blocks if not block.owner.is_clutter]
    _compute_text_stats(page, blocks)
    for block in blocks:
        score = (
            1
            + block.text.count(",")
            + block.text.count("，")
            + min(len(block.text) / 100, 3)
        )
        score *= min(1, len(block.text) / MIN_PARAGRAPH_CHARS)
        ancestor = (
            block.owner.parent if block.owner.tag in PARAGRAPH_TAGS else block.owner
        )
        for weight in ANCESTOR_WEIGHTS:
            if ancestor:
                ancestor.points += weight * score
                ancestor = ancestor.parent

    top_candidate = max(page.elements, key=_Element.score)
    selected = (
        _select_content_elements(page, top_candidate)
        if top_candidate.score() > 0
        else set()
    )
    for element in page.elements:
        if element.parent in selected and not element.is_menu():
            selected.add(element)
    return " ".join(
        block.text for block in blocks if block.owner in selected and not block.is_menu
    )


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    article: _Element | None = None
    is_content: bool = False
    marks: Set[str] = frozenset()
    is_clutter: bool = False
    has_landmark: bool = False
    content_boxes: int = 0
    chars: int = 0
    link_chars: int = 0
    link_excess: float = 0.0
    points: float = 0.0

    def link_density(self) -> float:
        return min(1, self.link_chars / max(self.chars, 1))

    def is_menu(self) -> bool:
        """Return whether this is a container of mostly link text, excluding nested menus."""
        return (
            self.link_excess > 0
            and self.tag not in PARAGRAPH_TAGS
            and self.tag not in ("td", "th", "tr")
        )

    def score(self) -> float:
        return self.points and (self.points + CONTENT_BONUS * self.is_content) * (
            1 - self.link_density()
        )


@dataclass(slots=True)
class _Block:
    owner: _Element
    text: str
    link_chars: int
    is_menu: bool


class _Page:
    """A page parsed into block-level elements and text blocks in document order. Inline elements create no nodes."""

    def __init__(self, html: str):
        self.elements, self.blocks = [_Element("")], []
        self._open = [self.elements[0]]
        self._open_tags = Counter()
        self._run = []
        self._link_chars = 0
        self._in_link = False
        self._links, self._has_plain_word = 0, False
        self._skipped = ""
        self._skipped_depth = 0
        self._skipped_within = None
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._text(html[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW_TAGS and not match[3].endswith("/"):
                pos = _RAW_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, match[3])
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if raw and not self._skipped_depth:
            self._run.append(
                unescape(_NUMERIC_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if self._in_link:
                self._link_chars += len(self._run[-1].strip())
            elif not self._has_plain_word:
                self._has_plain_word = any(map(str.isalnum, self._run[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in BLOCK_TAGS:
            self._start_inline(tag, attributes)
            return
        self._end_block()
        while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
            self._close()
        if tag in VOID_TAGS:
            return
        parent = self._open[-1]
        hints = _extract_hints(tag, attributes) | {tag}
        is_content = not hints.isdisjoint(CONTENT_WORDS)
        # An article's header contains its title, so it is not boilerplate.
        is_article_header = hints & BOILERPLATE_WORDS == {"header"} and (
            parent.article or hints & CONTENT_WORDS - {"main"}
        )
        element = _Element(
            tag,
            parent,
            parent.article,
            is_content,
            set() if is_article_header else _boilerplate_markers(tag, hints),
        )
        if tag == "article":
            element.article = element
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _start_inline(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        elif tag == "a":
            self._start_link(attributes)
        elif tag in VOID_TAGS or attributes.endswith("/"):
            return
        elif self._skipped_depth:
            self._skipped_depth += tag == self._skipped
        elif _boilerplate_markers(tag, _extract_hints(tag, attributes) - {"comment"}):
            self._skip(tag)

    def _start_link(self, attributes: str) -> None:
        """Handle an ``<a>`` tag. Skip only ads and hidden links, since a link's class usually describes its target."""
        if self._skipped_depth:
            return
        hints = _extract_hints("a", attributes)
        if HIDDEN in hints or hints & ADVERT_WORDS:
            self._skip("a")
        else:
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link

    def _skip(self, tag: str) -> None:
        self._skipped, self._skipped_depth, self._skipped_within = (
            tag,
            1,
            self._open[-1],
        )

    def _end(self, tag: str) -> None:
        if self._skipped_depth and tag == self._skipped:
            self._skipped_depth -= 1
        elif tag == "a":
            self._in_link = False
        elif tag == "br":
            self._text(" ")
        elif tag in BLOCK_TAGS:
            self._end_block()
            open_count = self._open_tags[tag]
            while open_count and self._open_tags[tag] == open_count:
                self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._in_link = False
        if self._skipped_depth and element is self._skipped_within:
            self._skipped_depth = 0

    def _end_block(self) -> None:
        is_menu = self._links >= MIN_MENU_LINKS and not self._has_plain_word
        if self._run and (text := " ".join("".join(self._run).split())):
            self.blocks.append(_Block(self._open[-1], text, self._link_chars, is_menu))
        self._run, self._link_chars, self._links, self._has_plain_word = [], 0, 0, False


def _extract_hints(tag: str, attributes: str) -> set[str]:
    """Extract keywords from class, id, role and itemprop. Ignore heading ids, which only repeat the heading text."""
    hints = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "role" and value.lower() in NOTICE_ROLES:
            hints.add("notice")
        elif name in ("class", "role", "itemprop") or (
            name == "id" and tag not in HEADING_TAGS
        ):
            hints.update(map(str.lower, _WORD.findall(_INDIRECT_HINT.sub("", value))))
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            hints.add(HIDDEN)
        elif name == "style" and _INVISIBLE.search(value):
            hints.add(HIDDEN)
    return hints


def _boilerplate_markers(tag: str, hints: set[str]) -> set[str]:
    """Return the boilerplate markers found in an element's tag and hints."""
    return (
        set()
        if tag in ("html", "body", "main")
        else hints & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
    )


def _compute_text_stats(page: _Page, blocks: list[_Block]) -> None:
    for element in page.elements:
        element.chars = element.link_chars = element.link_excess = (
            element.content_boxes
        ) = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
        block.owner.link_excess += block.link_chars - MAX_LINK_DENSITY * len(block.text)
    for element in page.elements[:0:-1]:
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.link_excess += 0 if element.is_menu() else element.link_excess
        element.parent.has_landmark |= element.has_landmark or element.tag in (
            "h1",
            "main",
        )
        element.parent.content_boxes += element.content_boxes + (
            element.is_content and not element.marks
        )


def _mark_comments(page: _Page) -> None:
    """Mark sections whose "Comments" heading includes a count or is followed by a container, not a paragraph."""
    headings = (
        block
        for block in page.blocks
        if block.owner.tag in HEADING_TAGS and block.owner.tag != "h1"
    )
    matches = {
        block.owner: match
        for block in headings
        if (match := _COMMENTS_HEADING.fullmatch(block.text))
    }
    if not matches:
        return
    children = defaultdict(list)
    for element in page.elements:
        children[element.parent].append(element)
    for parent in {heading.parent for heading in matches}:
        siblings, section_heading = children[parent], None
        for element, next_sibling in zip(siblings, [*siblings[1:], None]):
            if (
                section_heading
                and element.tag in HEADING_TAGS
                and element.tag <= section_heading.tag
            ):
                section_heading = None
            precedes_container = next_sibling and next_sibling.tag not in PARAGRAPH_TAGS
            if (
                not section_heading
                and element in matches
                and (precedes_container or any(matches[element].groups()))
            ):
                section_heading = element
            if section_heading:
                element.marks = element.marks | {"comments"}


def _mark_boilerplate(page: _Page) -> None:
    """Flag marked elements and their descendants as boilerplate, except wrappers with the title and most of the text.

    If no text would remain, retry and also exempt layout wrappers that enclose all of the page's content elements.
    """
    _compute_text_stats(page, page.blocks)
    root, *descendants = page.elements
    for lenient in (False, True):
        for element in descendants:
            element.is_clutter = element.parent.is_clutter
            if element.marks and not element.is_clutter:
                has_title = (
                    element.has_landmark
                    and element.tag != "header"
                    and HIDDEN not in element.marks
                )
                has_content = (
                    element.marks <= LAYOUT_MARKERS
                    and element.content_boxes == root.content_boxes > 0
                )
                element.is_clutter = 2 * element.chars <= root.chars or not (
                    has_title or (lenient and has_content)
                )
        if not all(block.owner.is_clutter for block in page.blocks):
            return


def _select_content_elements(page: _Page, top_candidate: _Element) -> set[_Element]:
    """Return the top candidate, expanded to its enclosing article, and any siblings that are also main content."""
    min_score = SIBLING_SCORE_RATIO * top_candidate.score()
    article, top_candidate = (
        top_candidate.article,
        top_candidate.article or top_candidate,
    )
    while top_candidate.parent and top_candidate.parent.chars == top_candidate.chars:
        top_candidate = top_candidate.parent

    def should_include(sibling: _Element) -> bool:
        if sibling.has_landmark and not top_candidate.has_landmark:
            return not sibling.is_menu()
        if article:
            # An <article> tag explicitly delimits the content, so only another <article> can continue it.
            return (
                sibling.tag == "article"
                and sibling.score() >= min_score + CONTENT_BONUS
            )
        is_prose = (
            sibling.tag in PARAGRAPH_TAGS | {"blockquote", "ol", "ul"}
            and sibling.link_density() < 0.25
        )
        return is_prose or sibling.score() >= min_score

    return {
        top_candidate,
        *(
            element
            for element in page.elements
            if element.parent is top_candidate.parent and should_include(element)
        ),
    }
