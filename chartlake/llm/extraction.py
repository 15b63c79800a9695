"""Extract the main text of web pages by text-to-tag ratio (based on Weninger, Hsu and Han, 2010).

The standard library's streaming HTML parser splits a page into lines, one per text block. Prose has
a high text-to-tag ratio; menus and link lists have a low one. The ratios are smoothed with a
Gaussian kernel, and two-means clustering finds the threshold above which a line is dense. The
content region is then expanded to the element enclosing the dense lines, so that it includes
headings, short paragraphs and lists.
"""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from chartlake.llm.batches import map_texts

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center div html main section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol "
    "p pre summary table tbody tfoot th thead tr ul".split(),
)
# Block elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_COMMENT_KEYWORDS = set(
    "comment commentlist comments discussion replies reply respond".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | set(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies copyright dialog footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_ATTRIBUTE_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar`, `tag-cookies` and `post-header` are false-positive keyword matches.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S+|\b(?:article|entry|post|story)[-_]+header"
)
# Headings in English, German, French and Spanish that start a comments or related-links section.
_CLOSING_HEADING = re.compile(
    r"[\d\W]*(?:(?:reader |user )?comments|leave a (?:comment|reply)|related(?: articles| posts)?"
    r"|(?:leser)?kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

_HEADLINE_BONUS = 5


def extract_main_text(pages_df: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add or replace a `text` column with the main text extracted from the `html` column.

    Text blocks keep their order and are separated by a blank line. Character references are decoded
    and whitespace within a block is collapsed. Each page is parsed independently and in full, even
    if it is long, malformed or a duplicate. Null pages and pages without an article yield an empty
    string. If regions tie, the first is selected. `sigma` is the smoothing width, in lines.
    """
    return pages_df.withColumn("text", main_text_from_html(pages_df["html"], sigma))


def main_text_from_html(html: Column, sigma: float = 1.0) -> Column:
    """Return a column expression for the main text of `html`. See `extract_main_text`."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        articles = (
            _select_article_blocks(_parse_text_blocks(page), sigma)
            for page in pages.to_pylist()
        )
        return pa.array(
            ["\n\n".join(line.text for line in lines) for lines in articles]
        )

    return map_texts(html, extract_batch, "string")


class _Element:
    """An HTML element with its line range and flags derived from its markup and ancestors."""

    def __init__(
        self, tag: str, attributes: dict, parent: "_Element | None", first_line: int
    ):
        self.tag = tag
        self.parent = parent
        self.start = first_line
        self.end = first_line
        self.kind = (tag, attributes.get("class"))
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).strip()
        tokens = (
            _ATTRIBUTE_TOKEN.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
            if attr_text
            else ()
        )
        tokens = (
            set(map(str.lower, tokens))
            if tag not in ("html", "body", "main")
            else set()
        )
        if tag in _BOILERPLATE_TAGS:
            tokens.add(tag)

        semantic_types = tag, attributes.get("role"), attributes.get("itemprop")
        is_article = "article" in semantic_types or "articleBody" in semantic_types
        self.article = self if is_article else parent and parent.article
        self.is_content = (
            is_article or "main" in semantic_types or bool(parent and parent.is_content)
        )
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in _CONTAINER_TAGS else parent.container
        self.marks = tokens and tokens & (_BOILERPLATE_KEYWORDS | _BOILERPLATE_TAGS)
        if self.is_content:
            self.marks -= {"header"}
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.is_unseen = bool(
            (parent and parent.is_unseen)
            or tag in _NON_TEXT_TAGS
            or (self.marks and tag not in _BLOCK_TAGS)
            or (attributes and tag not in ("html", "body") and _is_hidden(attributes))
        )
        self.is_furniture = False


def _is_hidden(attributes: dict) -> bool:
    style_match = _HIDING_STYLE.search(attributes.get("style") or "")
    return (
        bool(style_match)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _TextBlock:
    """A text block (one line) and the number of tags since the previous block."""

    def __init__(self, text: str, link_chars: int, tags: int, block: _Element):
        self.text = text
        self.tags = tags
        self.block = block
        self.plain_chars = max(len(text) - link_chars, 0)


class _TextBlockParser(HTMLParser):
    """HTML parser that collects text blocks and closes any unclosed elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_TextBlock] = []
        self.current = _Element("html", {}, None, 0)
        self.elements = [self.current]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0
        self._breaks = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br" and not self.current.is_unseen:
            self._pieces.append(" ")
            self._breaks += 1
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self.current.block.tag, ())
            and self.current.tag not in _NON_TEXT_TAGS
        ):
            self.handle_endtag(self.current.block.tag)
        if (tag in _BLOCK_TAGS or self._breaks > 1) and not self.current.is_unseen:
            self._end_line()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self.current = _Element(tag, dict(attrs), self.current, len(self.lines))
            self.elements.append(self.current)
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open[tag]:
            while self._close_current() != tag:
                pass

    def handle_data(self, data):
        if not self.current.is_unseen:
            self._pieces.append(data)
            if self.current.in_link:
                self._link_chars += len(data.strip())
            if not data.isspace():
                self._breaks = 0

    def parse_marked_section(self, i, report=1):
        # Treat `<![...]>` as a comment, as browsers do; older parsers raise an error on it.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        while self.current:
            self._close_current()

    def _close_current(self) -> str:
        element = self.current
        if element.tag in _BLOCK_TAGS and not element.is_unseen:
            self._end_line()
        element.end, self.current = len(self.lines), element.parent
        self._open[element.tag] -= 1
        return element.tag

    def _end_line(self):
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                _TextBlock(text, self._link_chars, self._tags, self.current.block)
            )
            self._tags = 0
        self._pieces, self._link_chars, self._breaks = [], 0, 0


def _parse_text_blocks(html: str) -> list[_TextBlock]:
    parser = _TextBlockParser()
    # Truncate numeric character references: eight digits already exceed the Unicode range, and
    # thousands would overflow the parser.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    _mark_boilerplate(parser.elements, parser.lines)
    return parser.lines


def _mark_boilerplate(elements: list[_Element], lines: list[_TextBlock]) -> None:
    """Set `is_furniture` on boilerplate elements.

    Boilerplate markers are ignored on wrappers that contain a headline and most of the page's text.
    """
    cum_chars = np.cumsum([0, *(line.plain_chars for line in lines)]).tolist()
    cum_headlines = np.cumsum([0, *(line.block.tag == "h1" for line in lines)]).tolist()
    for element in elements[1:]:
        start, end = element.start, element.end
        is_wrapper = (
            0 < cum_headlines[end] - cum_headlines[start] < end - start
            and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
            and element.tag in ("article", "div", "form", "section")
            and element.marks.isdisjoint(_COMMENT_KEYWORDS)
        )
        element.is_furniture = (
            element.parent.is_furniture
            or bool(element.marks and not is_wrapper)
            or (start < end and _closes_article(lines[start]))
        )


def _select_article_blocks(lines: list[_TextBlock], sigma: float) -> list[_TextBlock]:
    ratios = np.array(
        [
            0 if line.block.is_furniture else line.plain_chars / max(line.tags, 1)
            for line in lines
        ]
    )
    if not ratios.any():
        return []
    density = gaussian_smooth(np.log1p(ratios), sigma) * (ratios > 0)
    dense_indices = np.flatnonzero(density >= two_means_threshold(density))
    start, end, has_content_markup = _find_content_region(
        lines, [lines[i] for i in dense_indices]
    )
    if not has_content_markup and end - start == len(lines):
        # No markup delimits the article, so trim at the nearest link lists around the dense lines.
        link_indices = np.flatnonzero([_is_link_list(line) for line in lines])
        start = max(link_indices[link_indices < dense_indices[0]], default=-1) + 1
        end = min(link_indices[link_indices > dense_indices[-1]], default=end)
    for i in range(start + 1, end):
        if _closes_article(lines[i]) and not lines[i].block.container.is_furniture:
            end = min(end, i)
    region = [*_find_preceding_headline(lines, start, end), *lines[start:end]]
    return [
        line
        for line in region
        if not line.block.is_furniture and not _is_link_list(line)
    ]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the two-means cluster boundary, with the lower (markup) centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _find_content_region(
    lines: list[_TextBlock], dense_lines: list[_TextBlock]
) -> tuple[int, int, bool]:
    """Return the line range and `is_content` flag of the element with the most dense text.

    Siblings with the same tag and class, such as article sections, are grouped. Because a group may
    also be a comment list, it scores lower than a single element of the same size. A headline
    boosts the score.
    """
    char_counts = Counter()
    for line in dense_lines:
        char_counts[_find_container(line, len(lines))] += line.plain_chars
    groups = defaultdict(list)
    for container in char_counts:
        groups[_get_sibling_group_key(container)].append(container)
    is_headline = [
        line.block.tag == "h1" and not line.block.is_furniture for line in lines
    ]
    cum_headlines = np.cumsum([0, 0, *is_headline]).tolist()

    def score_group(group: list[_Element]) -> tuple[bool, float]:
        sizes = [char_counts[container] for container in group]
        bonus = (
            _HEADLINE_BONUS
            if cum_headlines[group[-1].end + 1] > cum_headlines[group[0].start]
            else 1
        )
        return group[0].is_content, bonus * (sum(sizes) * max(sizes)) ** 0.5

    best = max(groups.values(), key=score_group)
    has_boilerplate = any(
        line.block.is_furniture or _is_link_list(line) for line in lines
    )
    # Expand to enclosing containers with dense text of their own, unless that would select an
    # entire page that has boilerplate and is not marked up as content.
    while (
        not best[0].article
        and best[0].parent
        and (outer := best[0].parent.container) in char_counts
    ):
        if (
            has_boilerplate
            and outer.end - outer.start == len(lines)
            and not outer.is_content
        ):
            break
        best = groups[_get_sibling_group_key(outer)]
    return best[0].start, best[-1].end, best[0].is_content


def _find_container(line: _TextBlock, total_lines: int) -> _Element:
    """Return a line's article or container, treating single-line containers as paragraphs."""
    container = line.block.article or line.block.container
    while (
        not container.article
        and container.end - container.start == 1
        and container.parent
    ):
        outer = container.parent.container
        if (
            outer.end - outer.start == total_lines
            or outer.is_content != container.is_content
        ):
            break
        container = outer
    return container


def _get_sibling_group_key(container: _Element) -> object:
    """Return the grouping key shared by sibling elements that are scored together."""
    tag, classes = container.kind
    is_groupable = tag == "section" or classes or container.end - container.start == 1
    return (
        (container.parent, container.kind)
        if is_groupable and not container.article
        else container
    )


def _find_preceding_headline(
    lines: list[_TextBlock], start: int, end: int
) -> list[_TextBlock]:
    """Return the nearest `h1` in the three lines before a region, if the region has none."""
    if any(line.block.tag == "h1" for line in lines[start:end]):
        return []
    return [
        line for line in lines[max(start - 3, 0) : start] if line.block.tag == "h1"
    ][-1:]


def _is_link_list(line: _TextBlock) -> bool:
    return line.block.tag not in _HEADING_TAGS and 5 * line.plain_chars < len(line.text)


def _closes_article(line: _TextBlock) -> bool:
    is_subheading = line.block.tag in _HEADING_TAGS and line.block.tag != "h1"
    return is_subheading and bool(_CLOSING_HEADING.fullmatch(line.text))
