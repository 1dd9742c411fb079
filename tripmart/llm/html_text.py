"""The main text of web pages: flat text blocks, told apart by a decision tree.

A page is cut into blocks at its block-level tags. A block is described by its word count
and link density, those of its neighbours, and where it stands: in the page's article,
beside it (outside, or in a part that is never main text), or on a page that names no article.
Runs of links are menus, also inside an article; a single link between paragraphs is text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.decision_tree import decide, fit_tree
from tripmart.llm.labelled_pages import LABELLED_PAGES
from tripmart.llm.text import small_batches, whole_text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Never text of the page.
HIDDEN = frozenset("head iframe noscript object script select style svg template textarea title".split())
#: Elements that end an open paragraph.
AFTER_PARAGRAPH = frozenset("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                            "header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: What else a new element ends if it is still open, and what keeps it open.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
ASIDE = frozenset("aside button dialog footer form menu nav".split())
ASIDE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])")
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())


class _Blocks(HTMLParser):
    """Collects [text pieces, linked characters, stands aside, stands in an article, marked] per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, str]] = []
        self.names: Counter[str] = Counter()
        self.inside = dict.fromkeys(("hidden", "aside", "article", "link", "kept"), 0)
        self.fresh = True

    def _role(self, tag: str, attrs: dict) -> str:
        if tag in HIDDEN or "hidden" in attrs:
            return "hidden"
        if tag in ("article", "main"):
            return "article"
        if tag == "a":
            return "link"
        if tag in ASIDE or tag == "header" and not self.inside["article"] or attrs.get("role") in ASIDE_ROLES:
            return "aside"
        if tag not in ("html", "body") and any(ASIDE_NAMES.search(attrs.get(k) or "") for k in ("class", "id")):
            return "aside"
        return "kept" if "data-main" in attrs else ""

    def _end(self, tags: Collection[str], within: Collection[str] | None) -> None:
        """Close the last open element of these names and all in it, unless one of ``within`` (None: any block) lies between."""
        if not any(self.names[t] for t in tags):
            return
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at][0]
            if name in tags:
                break
            if name not in INLINE if within is None else name in within:
                return
        for name, role in self.open[at:]:
            self.names[name] -= 1
            if role:
                self.inside[role] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.fresh |= tag not in INLINE
        if tag in AFTER_PARAGRAPH:
            self._end({"p"}, {"button", "table", "td", "th"})
        self._end(*ENDS.get(tag, ((), ())))
        if tag not in VOID:
            self.names[tag] += 1
            role = self._role(tag, dict(attrs))
            self.open.append((tag, role))
            if role:
                self.inside[role] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag not in INLINE
        self._end({tag}, None if tag in INLINE else ())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if x]>`` are comments to a browser, also with names that don't exist."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if self.inside["hidden"] or self.fresh and not data.strip():
            return
        if self.fresh:
            self.blocks.append([[], 0, self.inside["aside"] > 0, self.inside["article"] > 0, self.inside["kept"] > 0])
            self.fresh = False
        self.blocks[-1][0].append(data)
        if self.inside["link"]:
            self.blocks[-1][1] += len(data)


def _blocks(html: str) -> tuple[list[str], list[tuple], list[bool]]:
    """The texts of a page's blocks, their features, and whether each is marked as main text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    texts = [" ".join("".join(b[0]).split()) for b in parser.blocks]
    has_article = any(b[3] for b in parser.blocks)
    shape = [(t.count(" ") + 1, min(1.0, b[1] / max(len(t), 1))) for t, b in zip(texts, parser.blocks, strict=True)]
    # Where a block stands: beside the main text, unknown, or in the page's article.
    place = [-1.0 if b[2] or has_article and not b[3] else float(b[3]) for b in parser.blocks]
    # What stands elsewhere is no neighbour: a headline that is a link isn't part of the menu above the article.
    beside = lambda i, where: shape[i] if 0 <= i < len(shape) and place[i] == where else (0, 0.0)
    rows = [(where, *shape[i], *beside(i - 1, where), *beside(i + 1, where)) for i, where in enumerate(place)]
    return texts, rows, [b[4] for b in parser.blocks]


@lru_cache(1)
def main_text_tree() -> tuple | bool:
    """The tree fitted on the blocks of the labelled pages."""
    rows, labels = [], []
    for page in LABELLED_PAGES:
        _, features, kept = _blocks(page)
        rows += features
        labels += kept
    return fit_tree(np.array(rows), np.array(labels))


def main_text(html: str, tree: tuple | bool) -> str:
    texts, rows, _ = _blocks(html)
    return " ".join(t for t, row in zip(texts, rows, strict=True) if decide(tree, row))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      carried: Sequence[str] = ()) -> DataFrame:
    """The main text of every page: ``id`` and ``text``, then the ``carried`` columns as they are.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by one space. Null and empty pages, and pages without main text,
    have an empty text. Repeated rows are answered one by one.
    """
    tree = main_text_tree()

    def extract(batches):
        for batch in small_batches(batches):
            texts = [main_text(html, tree) for html in batch.column("text").to_pylist()]
            yield batch.set_column(1, "text", pa.array(texts, pa.string()))

    names = {c: f"carried_{i}" for i, c in enumerate(carried)}
    rows = whole_text(pages, id_col, html_col, names)
    return rows.mapInArrow(extract, rows.schema).withColumnsRenamed({new: old for old, new in names.items()})
