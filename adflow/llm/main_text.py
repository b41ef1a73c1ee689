"""Extract the main text of web pages with a minimum cut.

A page is a sequence of text blocks.  Each block gets evidence for or against
being content: from the elements around it, their class names, its length and
its share of link text.  The evidence becomes the capacity of an edge to one
of two terminals.  Blocks that follow each other are tied together, more
closely if they have the same parent element.  The minimum cut then labels all
blocks at once: a short line between paragraphs stays with them, and a stray
sentence inside a menu does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adflow.llm.corpus import read_table
from adflow.llm.words import text_slices

# Elements without readable text, and those that end a block of text.
SILENT = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "select", "textarea", "button"}
BLOCKS = set(
    "address article aside blockquote body br center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that an opening tag closes when they are still open.
CLOSED_BY_BLOCK = {"p"}
CLOSED_BY_SAME = {"li", "dd", "dt", "td", "th", "tr", "option"}

# Evidence that an element gives to all text in it, until an inner one differs.
CONTENT_TAGS = {"article": 6.0, "main": 3.0}
BOILERPLATE_TAGS = {"nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "header": -4.0, "menu": -8.0, "dialog": -8.0}
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
BOILERPLATE_NAME = -8.0
CONTENT_NAMES = {"article", "content", "entry", "post", "story"}
CONTENT_NAME = 3.0

# Evidence of the block itself.
CHARS_FOR_ONE = 80.0
MOST_FOR_LENGTH = 2.0
NO_EVIDENCE = -0.5
LINK_SHARE = -4.0
# Ties between neighbouring blocks, and between neighbours with one parent.
TIE = 0.4
PARENT_TIE = 0.8

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Evidence(NamedTuple):
    """What an element says about the text in it, until an inner one differs."""

    value: float
    # What its tag says alone, or None; used when the element's name is not believed.
    by_tag: float | None
    outer: int  # the evidence around it


def element_evidence(tag: str, attributes: dict[str, str | None]) -> tuple[float | None, float | None]:
    """What an element and its tag alone say about its text; None where they say nothing.

    Names of both kinds, such as an article of the class "post comments-open",
    cancel out.
    """
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''} {attributes.get('role') or ''}"
    parts = {part.lower() for part in _NAME_PARTS.findall(names)}
    by_tag = CONTENT_TAGS.get(tag, BOILERPLATE_TAGS.get(tag))
    against, in_favour = bool(parts & BOILERPLATE_NAMES) and tag not in ("html", "body"), bool(parts & CONTENT_NAMES)
    if "hidden" in attributes:
        return BOILERPLATE_NAME, BOILERPLATE_NAME
    if against and not in_favour:
        return BOILERPLATE_NAME, by_tag
    if by_tag is None and in_favour and not against:
        return CONTENT_NAME, None
    return by_tag, by_tag


def believed(found: list[Evidence], chars: list[int]) -> list[float]:
    """The value of each piece of evidence, given how much text depends on it.

    A name like "share" around most of a page, with no sign of content
    elsewhere, belongs to a wrapper of the article and is not believed.
    """
    inside = list(chars)
    content = [count if evidence.value > 0 else 0 for evidence, count in zip(found, chars)]
    for at in range(len(found) - 1, 0, -1):
        inside[found[at].outer] += inside[at]
        content[found[at].outer] += content[at]
    values = [found[0].value]
    for at, evidence in enumerate(found[1:], 1):
        wraps_page = 2 * inside[at] > inside[0] and content[at] == content[0]
        if evidence.value < 0 and evidence.value != evidence.by_tag and wraps_page:
            values.append(values[evidence.outer] if evidence.by_tag is None else evidence.by_tag)
        else:
            values.append(evidence.value)
    return values


class PageBlocks(HTMLParser):
    """Cut a page into blocks of text: text, link characters, number of the evidence, parent."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.evidence = [Evidence(0.0, None, 0)]
        self._open: list[tuple[str, int, int]] = []
        self._parts: list[str] = []
        self._linked = self._elements = self._silent = self._links = 0
        self._parent = self._source = 0
        self.feed(page)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((text, self._linked, self._source, self._parent))
        self._parts, self._linked = [], 0

    def _count(self, tag: str, change: int) -> None:
        self._silent += change * (tag in SILENT)
        self._links += change * (tag == "a")

    def _close_down_to(self, place: int) -> None:
        if any(tag in BLOCKS for tag, _, _ in self._open[place:]):
            self._end_block()
        for tag, _, _ in self._open[place:]:
            self._count(tag, -1)
        del self._open[place:]

    def _close_last(self, tags: set[str], within: set[str]) -> None:
        """Close the last open element of ``tags`` unless one of ``within`` is around it."""
        for place in range(len(self._open) - 1, -1, -1):
            tag = self._open[place][0]
            if tag in tags:
                return self._close_down_to(place)
            if tag in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            if tag != "br":
                self._close_last(CLOSED_BY_BLOCK, BLOCKS - CLOSED_BY_BLOCK)
            if tag in CLOSED_BY_SAME:
                self._close_last({tag}, {"ul", "ol", "dl", "table"})
        if tag in VOID:
            return
        source = self._open[-1][1] if self._open else 0
        value, by_tag = element_evidence(tag, dict(attrs))
        if value is not None:
            self.evidence.append(Evidence(value, by_tag, source))
            source = len(self.evidence) - 1
        self._elements += 1
        self._open.append((tag, source, self._elements))
        self._count(tag, 1)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self._open) - 1, -1, -1):
            if self._open[place][0] == tag:
                return self._close_down_to(place)
        if tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._silent:
            return
        if not self._parts:
            # The innermost block element is the parent, whatever is bold or linked.
            self._source = self._open[-1][1] if self._open else 0
            inner = next((place for place in range(len(self._open) - 1, -1, -1) if self._open[place][0] in BLOCKS), 0)
            self._parent = self._open[inner - 1][2] if inner else 0
        self._parts.append(data)
        if self._links:
            self._linked += len(data.strip())


def content_side(evidence: list[float], ties: list[float]) -> list[bool]:
    """Label a chain of blocks by the minimum cut between two terminals.

    ``evidence`` above zero is capacity from the source, the content side;
    below zero, capacity to the sink.  ``ties[i]`` joins blocks i and i + 1.
    In a chain every cut is a sequence of labels, so the smallest is found in
    one pass that keeps the best cut for each label of the latest block.
    """
    if not evidence:
        return []
    content, other = max(-evidence[0], 0.0), max(evidence[0], 0.0)
    changes = []
    for value, tie in zip(evidence[1:], ties):
        # Whether the block before has the other label, if this one is content, and if it is not.
        changes.append((other + tie <= content, content + tie < other))
        content, other = min(content, other + tie) + max(-value, 0.0), min(other, content + tie) + max(value, 0.0)
    labels = [content < other]
    for from_content, from_other in reversed(changes):
        labels.append(labels[-1] != (from_content if labels[-1] else from_other))
    return labels[::-1]


def extract_text(page: str) -> str:
    """The main text of one page; blocks are joined by a space."""
    parsed = PageBlocks(page)
    blocks = parsed.blocks
    chars = [0] * len(parsed.evidence)
    for text, _, source, _ in blocks:
        chars[source] += len(text)
    around = believed(parsed.evidence, chars)
    evidence = [
        around[source] + NO_EVIDENCE + min(len(text) / CHARS_FOR_ONE, MOST_FOR_LENGTH) + LINK_SHARE * min(linked / len(text), 1.0)
        for text, linked, source, _ in blocks
    ]
    ties = [PARENT_TIE if one[3] == other[3] else TIE for one, other in zip(blocks, blocks[1:])]
    return " ".join(block[0] for block, content in zip(blocks, content_side(evidence, ties)) if content)


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id`` and ``text``.

    Null and empty pages have an empty text, as have pages of boilerplate only.
    """
    source = pages.select(pages[f"`{id_col}`"].alias("page_id"), pages[f"`{html_col}`"].alias("html"))
    id_type = source.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [extract_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "text": pa.array(texts, pa.string())})

    return source.mapInArrow(run, f"page_id {id_type}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address, main text and its length for every page."""
    pages = read_table(spark, data_dir, "pages")
    # The address travels with the id, so that no join is needed.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return main_text(keyed, "page").select(
        "page_id.page_id", "page_id.url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
