"""Main text of web pages, by comparing each page with the nearest ones of its host.

Pages of a host are ordered by URL path. Each is aligned, line by line, with the two pages before and after it by
longest common subsequences; lines that all of them share are the site's frame and are deleted, while a passage that
only some of them hold stays. Neighbours are the nearest pages with other lines: copies of a page, which would share
all of it, and pages without lines are passed over. A check against the markup
follows: a line inside elements that never hold main text (menus, headers, footers, forms, adverts, comments) goes even
if some neighbour lacks it, and a line of the element that names the article stays even if all neighbours quote it. A page
without neighbours keeps its article, or all but the frame where none is named. Forms and elements named like a frame
can also be wrapped around the page itself (`has-sidebar`); those don't count.

A line is the text of one block, its white space turned into single spaces. Null and empty pages, and pages without
any text of their own, give an empty text. Pages without a host are compared with each other. Repeated rows each get
their text. Long pages are read whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
FRAME_NAME = re.compile(r"(^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav\w*|"
                        r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
                        r"widget|consent|disclaimer|replies|respond)($|[\s_-])", re.I)
BESIDE = re.compile(r"(^|[\s_-])(comments?|related|replies|respond)($|[\s_-])", re.I)  # may hold articles, never the page
MAIN = {"article", "main"}
REACH = 2  # neighbours on each side
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "input", "link", "meta"}


class Lines(HTMLParser):
    """`lines`: (text, within the article, within a frame element) for each block with text, in page order.

    Elements that are either frames or wrappers of the page are numbered, and each knows the one around it, so the work
    grows in line with the page, however deep its elements are nested.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        # tag, main, frame, hidden, the innermost unsure element, the place of the innermost block
        self.open: list[tuple[str, bool, bool, bool, int, int]] = [("", False, False, False, 0, 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in `open`
        self.around = [0]  # the unsure element around each one; 0 is the page
        self.unsure: list[int] = []  # the innermost one for each line
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_line()
        self.settle()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, *self.open[-1][1:3]))
            self.unsure.append(self.open[-1][4])
        self.parts = []

    def settle(self) -> None:
        """Mark the lines in unsure elements, except in wrappers of the page.

        A wrapper holds an article or most of the page's text, and more text than stands outside of all frames.
        """
        n = len(self.around)
        held, own, has_main = [0] * n, [0] * n, [False] * n
        for (text, main, frame), e in zip(self.lines, self.unsure):
            held[e] += len(text)
            own[e] += 0 if frame else len(text)
            has_main[e] |= main and not frame
        for e in range(n - 1, 0, -1):
            held[self.around[e]] += held[e]
            has_main[self.around[e]] |= has_main[e]
        free, outside = own[0], [True] + [False] * (n - 1)  # text outside of all frames, elements that are no frames
        for e in sorted(range(1, n), key=lambda e: (-held[e], e)):  # an element comes after those around it
            if (has_main[e] or held[e] > held[0] / 2) and held[e] > free and outside[self.around[e]]:
                outside[e] = True
                free += own[e]
        self.lines = [(text, main, frame or not outside[e]) for (text, main, frame), e in zip(self.lines, self.unsure)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        _, main, frame, hidden, unsure, block = self.open[-1]
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        is_main = tag in MAIN or "main" == dict(attrs).get("role")
        # A header inside an article holds its title.
        is_frame = (tag in FRAME or bool(FRAME_NAME.search(named))) and tag not in ("html", "body") and not (
            main and tag == "header")
        is_frame = is_frame and not is_main
        if is_frame and (tag == "form" or tag not in FRAME) and not BESIDE.search(named):
            self.around.append(unsure)
            is_frame, unsure = False, len(self.around) - 1
        place = len(self.open)
        self.places[tag].append(place)
        self.open.append((tag, main or is_main, frame or is_frame, hidden or tag in HIDDEN, unsure,
                          block if tag in INLINE else place))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        # A stray end tag of an inline element doesn't close the block around it.
        if self.places[tag] and (tag not in INLINE or self.places[tag][-1] > self.open[-1][5]):
            for _ in range(len(self.open) - self.places[tag][-1]):
                self.places[self.open.pop()[0]].pop()

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Places of the lines of `page` in a longest common subsequence with `other`.

    A row of the usual table is one number: bit j is 0 where line j of `other` makes the subsequence longer. Only every
    so many rows are stored, and those between are computed again on the way back.
    """
    start = end = 0
    while start < min(len(page), len(other)) and page[start] == other[start]:
        start += 1
    while end < min(len(page), len(other)) - start and page[-1 - end] == other[-1 - end]:
        end += 1
    found = {*range(start), *range(len(page) - end, len(page))}
    both = set(page[start:len(page) - end]) & set(other[start:len(other) - end])
    places = [i for i in range(start, len(page) - end) if page[i] in both]
    others = [line for line in other[start:len(other) - end] if line in both]
    bits, full = dict.fromkeys(both, 0), (1 << len(others)) - 1
    for j, line in enumerate(others):
        bits[line] |= 1 << j

    def below(row: int, i: int) -> int:
        hit = row & bits[page[i]]
        return (row + hit | row - hit) & full

    row, stored, step = full, [], isqrt(len(places)) + 1
    for k, i in enumerate(places):
        if k % step == 0:
            stored.append(row)
        row = below(row, i)
    left = len(others)
    for block in reversed(range(len(stored))):
        part, rows = places[block * step:(block + 1) * step], [stored[block]]
        for i in part:
            rows.append(below(rows[-1], i))
        k = len(part)
        while k and left:
            if rows[k] >> left - 1 & 1:
                left -= 1
                continue
            k -= 1
            if rows[k] >> left - 1 & 1:
                found.add(part[k])
                left -= 1
    return found


def main_text(lines: list[tuple[str, bool, bool]], neighbours: list[list[str]]) -> str:
    """The lines that some neighbour doesn't share, checked against the markup: see the top of the module."""
    texts = [text for text, _, _ in lines]
    article = {i for i, (_, main, frame) in enumerate(lines) if main and not frame}
    if neighbours:
        shared = set.intersection(*(shared_lines(texts, other) for other in neighbours)) - article
    else:
        shared = set(range(len(lines))) - article if article else set()
    return "\n".join(texts[i] for i, (_, _, frame) in enumerate(lines) if not frame and i not in shared)


def compared(groups: list[tuple[list[str], dict]], i: int) -> list[tuple]:
    """Rows for the pages of groups[i], which have equal lines, from the two groups before and after it.

    Each group is (lines, pages by their lines with marks). Copies of the page or of another neighbour count once.
    """
    texts, pages = groups[i]
    near = {tuple(other) for other, _ in groups[max(0, i - REACH):i + REACH + 1] if other != texts}
    found = [(main_text(list(lines), [list(other) for other in near]), names) for lines, names in pages.items()]
    return [(page_id, url, text, len(text)) for text, names in found for page_id, url in names]


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1), F.lit(""))

    def texts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        site, groups, done = None, [], 0  # groups of the host, as far as they are still needed, and how many have results

        for batch in batches:
            rows = []
            for page_id, url, html, host in batch[["page_id", "url", "html", "host"]].itertuples(index=False, name=None):
                lines = tuple(Lines(html or "").lines)
                if not lines:
                    rows.append((page_id, url, "", 0))
                    continue
                texts = [text for text, _, _ in lines]
                if host != site:
                    for i in range(done, len(groups)):
                        rows += compared(groups, i)
                    site, groups, done = host, [], 0
                if not groups or groups[-1][0] != texts:
                    if len(groups) - done > REACH:
                        rows += compared(groups, done)
                        done += 1
                    if done > REACH:
                        groups, done = groups[1:], done - 1
                    groups.append((texts, {}))
                groups[-1][1].setdefault(lines, []).append((page_id, url))
            yield pd.DataFrame(rows, columns=["page_id", "url", "text", "n_chars"])
        yield pd.DataFrame([row for i in range(done, len(groups)) for row in compared(groups, i)],
                           columns=["page_id", "url", "text", "n_chars"])

    return (pages.select("page_id", "url", "html", host.alias("host"), path.alias("path"))
            .repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInPandas(texts_of, "page_id long, url string, text string, n_chars long"))
