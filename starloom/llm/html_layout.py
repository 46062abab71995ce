"""Locate the main article on a page using its markup and tree structure."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import accumulate, takewhile
from math import inf

from starloom.llm.html_blocks import Element, TextBlock, parse_page, extract_title
from starloom.llm.html_marks import (
    APPENDIX_LABEL_PATTERN,
    CONTENT_TAGS,
    HEADINGS,
    PAGE_TAGS,
    MarkupLabel,
)

PROSE_TAGS = HEADINGS | frozenset("blockquote dd dt li p pre".split())
_PART_TAGS = frozenset("blockquote dd dl li ol ul".split())
_CELL_TAGS = frozenset("li td th".split())
_POST_TAGS = frozenset("article div li section".split())
_BYLINE_TAGS = frozenset("div footer h4 h5 h6 header p".split())

# Ad labels in English, German, French and Spanish.
_ADVERT_LABEL_PATTERN = re.compile(
    r"(advert(isement|ising)?|sponsored( \w+)?|anzeige|werbung|publicité|publicidad):?",
    re.I,
)
# Author attribution or timestamp in the first line of a comment.
_BYLINE_PATTERN = re.compile(r"\b(says|said|writes|wrote|ago|\d{4}-\d\d-\d\d)\b")

# Lengths in characters: the maximum for a label or byline, and the minimum for a full paragraph.
_LINE_LENGTH = 60
_PARAGRAPH_LENGTH = 200
_SMALL_CONTAINER_BLOCKS = 4
_MIN_MENU_LINKS = 3


class Layout:
    """A page's text blocks and the structural context used to classify them.

    Attributes:
        marks: The label of each block: content, boilerplate (``FURNITURE``) or none.
        body: The indices of the blocks in the article's container.
        headline: The index of the article's headline block, if any.
    """

    def __init__(self, html: str) -> None:
        elements, self.blocks = parse_page(html)
        self._elements = [element for element in elements if element.numbers]
        self._title = extract_title(html)
        self._lengths = [0, *accumulate(len(block.text) for block in self.blocks)]
        self._prose = [0, *accumulate(map(_prose_length, self.blocks))]
        self._titled = self._around_titles()

        self.marks = [MarkupLabel.NONE] * len(self.blocks)
        self._inherit_marks()
        self._mark_labelled_parts()
        self._mark_invitations(
            [element for element in elements if element.tag == "form"]
        )
        posts = self._posts()
        main_container = self._core(posts)
        self.body = self._around(main_container) if main_container else set()
        self._mark_comments(posts)
        self._mark_teasers()
        self.headline = self._find_headline()
        self.marks = [
            MarkupLabel.FURNITURE if label is MarkupLabel.HEADER else label
            for label in self.marks
        ]
        if (
            self.headline is not None
            and self.marks[self.headline] is MarkupLabel.FURNITURE
        ):
            self.marks[self.headline] = MarkupLabel.NONE

    def _inherit_marks(self) -> None:
        """Propagate element labels to their blocks, treating nested articles as boilerplate.

        Boilerplate labels are ignored on wrappers of the page or the article, and on the article's
        own header.
        """
        prose_lengths = self._prose_by_furniture()
        article_elements: set[Element] = set()
        for element in self._elements:
            inherited_label = self.marks[element.first]
            label = element.mark
            is_nested = element.tag == "article" and element.box in article_elements
            if element.tag == "article" or element.box in article_elements:
                article_elements.add(element)
            if label >= MarkupLabel.HEADER or is_nested:
                text_ratio = (
                    _sum_within_element(self._lengths, element) / self._lengths[-1]
                )
                is_main = element in self._titled and (
                    element.tag in CONTENT_TAGS
                    or prose_lengths[element]
                    > max(prose_lengths[None], _PARAGRAPH_LENGTH)
                    or (
                        inherited_label is MarkupLabel.CONTENT
                        if label is MarkupLabel.HEADER
                        else text_ratio > 0.5
                    )
                )
                is_wrapper = text_ratio > 0.9 and (
                    element.tag == "form" or label is MarkupLabel.CONTENT
                )
                label = (
                    MarkupLabel.NONE
                    if is_main or is_wrapper
                    else MarkupLabel.FURNITURE if is_nested else label
                )
            if label > inherited_label:
                self._mark(element.numbers, label)

    def _prose_by_furniture(self) -> Counter[Element | None]:
        """Sum prose length by innermost boilerplate element, with all other prose under ``None``."""
        innermost: dict[Element | None, Element | None] = {None: None}
        for element in self._elements:
            innermost[element] = (
                element
                if element.mark >= MarkupLabel.HEADER
                else innermost[element.box]
            )
        prose_lengths: Counter[Element | None] = Counter()
        for block in self.blocks:
            prose_lengths[innermost[block.element]] += _prose_length(block)
        return prose_lengths

    def _mark_labelled_parts(self) -> None:
        """Label sections introduced by a line like "Comments" or "Advertisement" as boilerplate."""
        for index, block in enumerate(self.blocks):
            if (
                len(block.text) > _LINE_LENGTH
                or self.marks[index] is MarkupLabel.FURNITURE
            ):
                continue
            appendix_match = APPENDIX_LABEL_PATTERN.fullmatch(block.text)
            label_match = appendix_match or _ADVERT_LABEL_PATTERN.fullmatch(block.text)
            if (
                not label_match
                or self._may_be_headline(block)
                or block.element.tag in _CELL_TAGS
            ):
                continue
            if block.element.tag not in HEADINGS:
                self.marks[index] = MarkupLabel.FURNITURE
            elif appendix_match:
                self._mark(self._section_from(index), MarkupLabel.FURNITURE)
            container = block.element
            while (
                container
                and container.first == index
                and len(container.numbers) <= _SMALL_CONTAINER_BLOCKS
            ):
                if container.tag == "div" and self._is_small(container):
                    self._mark(container.numbers, MarkupLabel.FURNITURE)
                container = container.box

    def _mark_invitations(self, forms: list[Element]) -> None:
        """Label small containers with a form and little text as boilerplate."""
        for form in forms:
            if (
                self._is_small(form.box)
                and _sum_within_element(self._prose, form.box) < _PARAGRAPH_LENGTH
            ):
                self._mark(form.box.numbers, MarkupLabel.FURNITURE)

    def _section_from(self, index: int) -> range:
        """Return the block range of the section that starts with the heading at ``index``.

        The section runs to the next sibling heading of equal or higher rank, or to the end of its
        container. In the article's own container, a heading followed by a list of links covers only
        that list, and any other heading before the article text covers only itself.
        """
        heading = container = self.blocks[index].element
        while container.box and len(container.numbers) == 1:
            container = container.box
        following = range(index + 1, container.end)
        if container in self._titled:
            n_links = sum(1 for _ in takewhile(self._is_listed_link, following))
            if (
                n_links
                or self._prose[index] - self._prose[container.first] < _LINE_LENGTH
            ):
                return range(index, index + 1 + n_links)
        for next_index in following:
            element = self.blocks[next_index].element
            if (
                element.tag in HEADINGS
                and element.tag <= heading.tag
                and element.box is heading.box
            ):
                return range(index, next_index)
        return range(index, container.end)

    def _is_small(self, container: Element) -> bool:
        """Check if a container has few blocks, no headline and under half of its parent's prose."""
        return (
            container.box is not None
            and container not in self._titled
            and len(container.numbers) <= _SMALL_CONTAINER_BLOCKS
            and 2 * _sum_within_element(self._prose, container)
            < _sum_within_element(self._prose, container.box)
        )

    def _posts(self) -> dict[int, TextBlock]:
        """Map the index of each block in a post to that post's byline.

        A post is one of several sibling containers that each have a byline.
        """
        threads = defaultdict(dict)
        for element in self._elements:
            if element.tag in _POST_TAGS and (byline := self._byline_of(element)):
                threads[element.box, element.tag][element] = byline
        posts: dict[int, TextBlock] = {}
        for thread in threads.values():
            if len(thread) > 1 and next(iter(thread)).first not in posts:
                posts |= {
                    i: byline for post, byline in thread.items() for i in post.numbers
                }
        return posts

    def _byline_of(self, container: Element) -> TextBlock | None:
        """Find a byline: a first line with a link or distinct markup, or a last line with a link."""
        if container in self._titled or len(container.numbers) < 2:
            return None
        first, second, last = (
            self.blocks[i]
            for i in (container.first, container.first + 1, container.end - 1)
        )
        for line, is_distinct in (
            (first, first.element.kind != second.element.kind),
            (last, False),
        ):
            is_candidate = line.element is container or line.element.tag in _BYLINE_TAGS
            if (
                is_candidate
                and len(line.text) <= _LINE_LENGTH
                and (is_distinct or line.link_share > 0)
            ):
                return line
        return None

    def _core(self, posts: dict[int, TextBlock]) -> Element | None:
        """Return the container with the highest prose score.

        Prose from one level deeper has half weight, and prose that is labeled as content or follows
        a headline has triple weight. Prose in posts or before the first headline is down-weighted.
        """
        candidates = [
            (i, block)
            for i, block in enumerate(self.blocks)
            if self.marks[i] < MarkupLabel.HEADER
        ]
        headlines = {
            index for index, block in candidates if self._may_be_headline(block)
        }
        first_headline = min(headlines, default=0)
        chars_since_headline = inf
        scores: dict[Element, float] = defaultdict(float)
        n_blocks, near_headline = Counter(), set()
        for index, block in candidates:
            container = (
                block.element.box if block.element.tag in PROSE_TAGS else block.element
            )
            chars_since_headline = 0 if index in headlines else chars_since_headline
            if (
                chars_since_headline < _PARAGRAPH_LENGTH
                and container.tag not in PAGE_TAGS
            ):
                near_headline.add(container)
            chars_since_headline += _prose_length(block)

            weight = len(block.text) * (1 - block.link_share)
            weight *= 3 if self.marks[index] is MarkupLabel.CONTENT else 1
            weight /= 10 if index in posts or index < first_headline else 1
            scores[container] += weight
            if index not in posts or container.box in self._titled:
                scores[container.box or container] += weight / 2
            n_blocks[container] += 1
        if not scores:
            return None
        best = max(
            scores,
            key=lambda container: scores[container]
            * (3 if container in near_headline else 1),
        )
        if n_blocks[best] == 1 and best.tag == "div" and best.box.tag not in PAGE_TAGS:
            best = best.box
        while best.tag in _PART_TAGS:
            best = best.box
        return best

    def _around(self, container: Element) -> set[int]:
        """Return the block indices of the article that encloses ``container``.

        If there is no such article, use the container and its similar prose siblings.
        """
        article = container
        while article and article.tag != "article":
            article = article.box
        match_siblings = bool(container.attributes) or container.tag == "section"
        # When paragraphs are direct children of the page root, exclude the root's other containers.
        has_root_prose = container.tag in PAGE_TAGS and 1 < sum(
            block.element is container
            or (block.element.box is container and block.element.tag in PROSE_TAGS)
            for block in self.blocks
        )

        body_elements = {article or container}
        for element in self._elements:
            is_excluded = (
                has_root_prose
                and element.tag not in PROSE_TAGS
                and element.tag not in _PART_TAGS
            )
            is_similar = (
                match_siblings
                and element.box is container.box
                and element.kind == container.kind
            )
            if (is_similar and not self._has_menu(element.numbers)) or (
                element.box in body_elements and not is_excluded
            ):
                body_elements.add(element)
        return {
            index
            for index, block in enumerate(self.blocks)
            if block.element in body_elements
        }

    def _mark_comments(self, posts: dict[int, TextBlock]) -> None:
        """Label posts that follow the article text as boilerplate.

        Posts inside the article body qualify only if their byline has a link, author or timestamp.
        """
        last_paragraph = max(
            (i for i in self._paragraphs() if i not in posts), default=inf
        )
        for index, byline in posts.items():
            has_attribution = byline.link_share > 0 or _BYLINE_PATTERN.search(
                byline.text
            )
            if index > last_paragraph and (has_attribution or index not in self.body):
                self.marks[index] = MarkupLabel.FURNITURE

    def _mark_teasers(self) -> None:
        """Label articles outside the main body as boilerplate if they start with a link."""
        first = min(self.body, default=0)
        last = max(self.body, default=inf)
        for element in self._elements:
            is_other_article = element.tag == "article" and (
                element.end <= first or element.first > last
            )
            if is_other_article and self.blocks[element.first].link_share > 0.5:
                self._mark(element.numbers, MarkupLabel.FURNITURE)

    def _find_headline(self) -> int | None:
        """Return the index of the nearest headline candidate before the article text.

        Falls back to a heading directly before the text. A candidate outside the body is treated as
        the site name if it is in the site header, or in another container and followed by a menu,
        unless the page title starts with it.
        """
        paragraphs = self._paragraphs()
        if not paragraphs:
            return None
        start = min(paragraphs)
        follows_heading = start > 0 and self.blocks[start - 1].element.tag in HEADINGS
        for index in reversed(range(start)):
            block = self.blocks[index]
            if not self._may_be_headline(block):
                continue
            if index in self.body or self._title.startswith(block.text):
                return index
            parent = block.element.box
            is_separate = (
                follows_heading or parent.end <= start or parent.tag in PAGE_TAGS
            )
            if self._belongs_to_site(index) or (
                is_separate and self._has_menu(range(index, start))
            ):
                break
            return index
        return (
            start - 1
            if follows_heading and self.marks[start - 1] < MarkupLabel.HEADER
            else None
        )

    def _belongs_to_site(self, index: int) -> bool:
        if self.marks[index] is not MarkupLabel.HEADER:
            return self.marks[index] is MarkupLabel.FURNITURE
        header = self.blocks[index].element
        while header.mark is not MarkupLabel.HEADER:
            header = header.box
        return header.box.tag in PAGE_TAGS

    def _around_titles(self) -> set[Element | None]:
        """Return the elements that are or contain ``<main>`` or a headline candidate."""
        containers = {
            block.element for block in self.blocks if self._may_be_headline(block)
        }
        for element in reversed(self._elements):
            if element in containers or element.tag == "main":
                containers.update((element, element.box))
        return containers

    def _may_be_headline(self, block: TextBlock) -> bool:
        tag, text = block.element.tag, block.text
        return tag == "h1" or (
            tag in HEADINGS
            and 3 * len(text) >= len(self._title)
            and text in self._title
        )

    def _paragraphs(self) -> list[int]:
        candidates = (
            index for index in self.body if self.marks[index] < MarkupLabel.HEADER
        )
        return [
            index for index in candidates if self._prose[index + 1] > self._prose[index]
        ]

    def _is_listed_link(self, index: int) -> bool:
        return (
            self.blocks[index].element.tag == "li"
            and self.blocks[index].link_share > 0.5
        )

    def _has_menu(self, indices: range) -> bool:
        return (
            sum(self.blocks[index].link_share > 0.5 for index in indices)
            >= _MIN_MENU_LINKS
        )

    def _mark(self, indices: range, label: MarkupLabel) -> None:
        self.marks[indices.start : indices.stop] = [label] * len(indices)


def _prose_length(block: TextBlock) -> int:
    """Return the number of non-link characters in a block, or 0 for a heading."""
    return (
        0
        if block.element.tag in HEADINGS
        else round(len(block.text) * (1 - block.link_share))
    )


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.end] - prefix_sums[element.first]
