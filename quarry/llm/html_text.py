"""Main text of web pages by a tree-structured graphical model over DOM elements.

Every block element is frame (it holds content, as ``body`` does), content or boilerplate.
Its tag, class words and share of linked text speak for one of them, and potentials between parent and child carry the decision down a
subtree. Messages pass from the leaves to the root and back (sum-product), which gives
the exact probabilities of each element; text of elements more likely content than not is
kept. Inline elements belong to the block around them. All potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object svg math select textarea".split())
# An opening tag ends open elements of these kinds, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}}
# All that may stand in a head; anything else ends it, as </head> may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta title noscript noframes script style template".split())
# Parts of lists and tables tell nothing that the whole doesn't, however many there are.
PARTS = frozenset("li dt dd tr td th tbody thead tfoot".split())
WORD = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Elements of a page in document order, with parents, features and the text runs between them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.cues, self.marks, self.links = [-1], [["root"]], [None], 0
        self.tags, self.stack, self.opened = ["root"], [0], Counter()
        # (element, text, whether a link); element -1 is a block border.
        self.runs: list[tuple[int, str, bool]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.opened["head"] and (tag == "body" or tag not in IN_HEAD and self.tags[self.stack[-1]] == "head"):
            self._end("head")
        if tag not in INLINE:
            if self.opened["p"]:
                self._end("p")
            for other in ENDS.get(tag, ()):
                if self.tags[self.stack[-1]] == other:
                    self._end(other)
            self.runs.append((-1, "", False))
        elif tag == "br":
            self.runs.append((self.stack[-1], " ", False))
        if tag == "a":
            self.links += 1
        if tag in VOID or tag in INLINE:
            return
        found = dict(attrs)
        words = WORD.findall(" ".join(found.get(k) or "" for k in ("class", "id", "role")).lower())
        above = self.stack[-1]
        self.parent.append(above)
        self.cues.append([f"<{tag}>"] * (tag not in PARTS) + sorted({"." + w for w in words}))
        self.marks.append(found.get("data-main"))
        self.tags.append(tag)
        self.stack.append(len(self.tags) - 1)
        self.opened[tag] += 1

    def _end(self, tag):
        while (closed := self.tags[self.stack.pop()]) != tag:
            self.opened[closed] -= 1
        self.opened[tag] -= 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.runs.append((-1, "", False))
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.opened[tag]:
            self._end(tag)

    def handle_data(self, data):
        if self.tags[self.stack[-1]] == "head" and data.strip():
            self._end("head")
        self.runs.append((self.stack[-1], data, self.links > 0))

    def features(self) -> list[list[str]]:
        """Cues of each element, with a mark on those whose text is mostly links."""
        own, links = [0] * len(self.tags), [0] * len(self.tags)
        for element, text, linked in self.runs:
            if element >= 0:
                own[element] += len(text)
                links[element] += len(text) * linked
        for i in range(len(own) - 1, 0, -1):
            own[self.parent[i]] += own[i]
            links[self.parent[i]] += links[i]
        return [[*cues, "links"] if 2 * linked > length and tag not in PARTS else cues
                for tag, cues, linked, length in zip(self.tags, self.cues, links, own, strict=True)]


FRAME, CONTENT, BOILERPLATE = range(3)


def scaled(a: float, b: float, c: float) -> tuple[float, float, float]:
    total = a + b + c
    return a / total, b / total, c / total


class ContentModel:
    """Potentials counted on labelled pages, given as HTML with ``data-main`` marks."""

    def __init__(self, labelled: list[str]):
        seen, cues, pairs = Counter(), (Counter(), Counter(), Counter()), Counter()
        for page in map(Page, labelled):
            label = [BOILERPLATE] * len(page.tags)
            for i, mark in enumerate(page.marks):
                if mark is not None:
                    label[i] = CONTENT if mark == "1" else BOILERPLATE
                elif i and label[page.parent[i]] == CONTENT:
                    label[i] = CONTENT
            for i in range(len(label) - 1, 0, -1):  # what holds content without being it is frame
                above = page.parent[i]
                if label[i] in (CONTENT, FRAME) and label[above] == BOILERPLATE and page.marks[above] is None:
                    label[above] = FRAME
            for i, found in enumerate(page.features()):
                seen[label[i]] += 1
                cues[label[i]].update(found)
                if i:
                    pairs[label[page.parent[i]], label[i]] += 1
        states = range(3)
        self.cue = {c: tuple((cues[s][c] + 0.1) / (seen[s] + 1) for s in states) for c in set().union(*cues)}
        self.pair = [[(pairs[a, b] + 0.05) / (sum(pairs[a, s] for s in states) + 0.15) for b in states] for a in states]

    def marginals(self, page: Page) -> list[float]:
        """Probability of each element to be content."""
        (ff, fc, fb), (cf, cc, cb), (bf, bc, bb) = self.pair
        n, parent = len(page.tags), page.parent
        belief, up = [], [(1.0, 1.0, 1.0)] * n
        for found in page.features():
            f = c = b = 1 / 3
            for cue in found:
                if cue in self.cue:
                    x, y, z = self.cue[cue]
                    f, c, b = scaled(f * x, c * y, b * z)
            belief.append((f, c, b))
        belief[0] = (1.0, 0.0, 0.0)  # the page itself is frame
        for i in range(n - 1, 0, -1):
            f, c, b = belief[i]
            up[i] = x, y, z = scaled(ff * f + fc * c + fb * b, cf * f + cc * c + cb * b, bf * f + bc * c + bb * b)
            f, c, b = belief[parent[i]]
            belief[parent[i]] = scaled(f * x + 1e-300, c * y + 1e-300, b * z + 1e-300)
        for i in range(1, n):
            (f, c, b), (x, y, z) = belief[parent[i]], up[i]
            f, c, b = scaled(f / x, c / y, b / z)  # the parent's belief without this child's message
            x, y, z = belief[i]
            belief[i] = scaled(x * (f * ff + c * cf + b * bf) + 1e-300, y * (f * fc + c * cc + b * bc) + 1e-300,
                               z * (f * fb + c * cb + b * bb) + 1e-300)
        return [c for _, c, _ in belief]

    def extract(self, html: str) -> str:
        """Main text: blocks in page order joined by a line break, white space inside a block as one space."""
        if not html:
            return ""
        page = Page(html)
        keep = [p >= 0.5 for p in self.marginals(page)]
        hidden = [False] * len(keep)
        for i in range(1, len(keep)):
            hidden[i] = hidden[page.parent[i]] or page.tags[i] in UNSEEN
        blocks, block = [], []
        for element, text, _ in [*page.runs, (-1, "", False)]:
            if element < 0:
                if joined := " ".join("".join(block).split()):
                    blocks.append(joined)
                block = []
            elif not hidden[element] and keep[element]:
                block.append(text)
        return "\n".join(blocks)


@lru_cache(maxsize=1)
def bundled_model() -> ContentModel:
    """The model of the labelled pages that come with the library."""
    return ContentModel(files("quarry.llm").joinpath("labelled_pages.html").read_text("utf-8").split("<!-- page -->"))


def extract_pages(pages: DataFrame, labelled: list[str] | None = None, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and main ``text`` of every page; empty where there is none or the html is NULL.

    ``labelled`` replaces the bundled training pages. One output row per input row.
    """
    def run(batches):
        model = ContentModel(labelled) if labelled else bundled_model()
        for part, texts in text_slices(batches, "html", 200):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array([model.extract(t) for t in texts], pa.string())],
                ["id", "url", "text"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.col(html_col).cast("string").alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
