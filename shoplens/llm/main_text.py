"""Extract the main text of HTML pages as the contiguous region with the highest score.

A page is read as a sequence of text pieces, each below a path of elements. Words score positive, words
below elements that usually hold no main text score negative. How much so is learned from pages whose
authors mark the main text with ``article`` or ``main``: an element is blamed for the words outside it,
but only the outermost one without any main text, so that a list isn't blamed for standing in a menu.
One linear scan finds the region with the highest sum. Within it, pieces below blamed elements
(an advert between two paragraphs, a form, readers' comments) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import data_path

SAMPLE_PAGES = 2_000  # pages that the elements' weights are learned from
BLAMED_FROM = 1.0  # log odds of words outside the main text
MOST_AGAINST = 1.0  # what one blamed piece can take from a region, so that a long advert doesn't split an article
TEXT_SCHEMA = "page_id long, url string, text string, n_chars long"

# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and names in class, id and role, that stand for what isn't main text on any page.
NOT_MAIN_ELEMENTS = frozenset("aside button dialog footer form menu nav select".split())
NOT_MAIN_NAMES = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies dialog disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice
notification pagination popup promo promoted promotion related replies respond search share sharing sidebar signup skip social sponsor
sponsored subscribe toolbar widget""".split())
# A name of several words counts if the others only say what or where the box is: "ad-slot", but not "category-social-media" or "with-sidebar".
BOX_WORDS = frozenset("""area article bar block blog body bottom box button buttons container content entry form global group header inner
item items left links list main outer page panel post posts primary right secondary section site slot top unit wrap wrapper""".split())
# What readers wrote can be an article or a section of its own within the main text.
READERS_NAMES = frozenset("comment comments disqus replies respond".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# What is skipped whole. A head is not: its end tag may be missing, and what it holds is skipped or has no text. An svg can close
# itself; one without an end tag ends at the next element that can't be in it.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"
    r"|(?:[^<]|<(?!/?svg\b))*+</svg\s*>|.*?(?=</?(?:article|b|blockquote|body|br|div|dl|em|h[1-6]|header|hr|img|li|main|ol|p|pre|section|span|strong|table|ul)\b)|.*)"
    r"|<(script|style|title|textarea|noscript|template|iframe|object)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def names_other_text(name: str, words: frozenset[str] = NOT_MAIN_NAMES) -> bool:
    """Whether a whole name stands for something besides the main text, and has one of ``words``."""
    parts = set(name.split("-"))
    return not parts.isdisjoint(words) and parts <= NOT_MAIN_NAMES | BOX_WORDS


def element_names(tag: str, attributes: str, in_article: bool) -> frozenset[str]:
    """The names that an element is judged by, in lower case and without numbers.

    Ids of headings, and of sections in an article, are places to link to and say what the text is about.
    So do the names of an article itself. Only readers' comments are told by them.
    """
    out = set()
    for kind, *values in _NAMES.findall(attributes):
        names = {"-".join(re.findall("[a-z]+", name)) for name in "".join(values).lower().split()} - {""}
        if tag in ("article", "main") or kind.lower() == "id" and (tag in HEADINGS or tag == "section" and in_article):
            names = {name for name in names if names_other_text(name, READERS_NAMES) and tag not in HEADINGS}
        out |= names
    return frozenset(out)


class Page:
    """Elements (tag, names, parent) in page order, and text pieces (element, block, text)."""

    def __init__(self, source: str):
        self.tags, self.names, self.parents = ["html"], [frozenset()], [0]
        self.pieces: list[tuple[int, int, str]] = []
        stack, block, at = [0], 0, 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self.pieces.append((stack[-1], block, source[at : token.start()]))
            at = token.end()
            tag = (token[3] or "").lower()
            if tag in BLOCKS:
                block += 1
            elif tag == "br":
                self.pieces.append((stack[-1], block, " "))
            if not tag or tag in VOID or tag == "head":
                continue
            if token[2]:
                above = next((k for k in range(len(stack) - 1, 0, -1) if self.tags[stack[k]] == tag), None)
                if above:
                    del stack[above:]
            elif tag in BLOCKS or "=" in token[4]:
                if self.tags[stack[-1]] == tag in ("p", "li", "option"):  # these end where the next begins
                    stack.pop()
                in_article = tag == "section" and any(self.tags[k] in ("article", "main") for k in stack)
                self.tags.append(tag)
                self.names.append(element_names(tag, token[4], in_article) if "=" in token[4] else frozenset())
                self.parents.append(stack[-1])
                stack.append(len(self.tags) - 1)
        if at < len(source):
            self.pieces.append((stack[-1], block, source[at:]))

    def main(self) -> list[bool]:
        """Whether each element is, or lies in, what the author marked as main text."""
        out = [False]
        for tag, names, parent in zip(self.tags[1:], self.names[1:], self.parents[1:], strict=True):
            out.append(out[parent] or tag in ("article", "main") and not names)  # only readers' comments have names
        return out

    def holds(self, marked: list[bool]) -> list[bool]:
        """Whether each element has a marked one in it, or is marked."""
        out = list(marked)
        for k in range(len(out) - 1, 0, -1):
            out[self.parents[k]] |= out[k]
        return out

    def features(self, k: int) -> list[str]:
        """What an element is judged by: its names, or its tag if it has none and the tag says something."""
        return [f".{name}" for name in self.names[k]] or [tag for tag in (self.tags[k],) if tag not in ("div", "section", "span", "p")]


def count_features(source: str) -> Counter[tuple[str, bool]]:
    """Words by (element feature, in main text) on a page with marked main text."""
    page, counts = Page(source), Counter()
    main = page.main()
    holds = page.holds(main)
    if any(main):
        for element, _, text in page.pieces:
            words, k, outermost = len(text.split()), element, None
            while words and k:
                if holds[k]:
                    counts.update({(f, True): words for f in page.features(k)})
                else:
                    outermost = k
                k = page.parents[k]
            if outermost:
                counts.update({(f, False): words for f in page.features(outermost)})
    return counts


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log odds of words outside the main text for tags and names, from about ``sample_pages`` pages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for source in batch.column(0).to_pylist():
                total.update(count_features(source or ""))
            if total:
                yield pa.RecordBatch.from_pydict({"feature": [f for f, _ in total], "main": [m for _, m in total], "words": [*total.values()]})

    share = min(1.0, sample_pages / max(pages.count(), 1))
    found = (pages.select(F.col("html").cast("string")).sample(share, seed=1).mapInArrow(count, "feature string, main boolean, words long")
             .groupBy("feature").agg(F.sum(F.expr("if(main, words, 0)")).alias("inside"), F.sum(F.expr("if(main, 0, words)")).alias("outside"))
             .where("outside > 20 * inside AND outside >= 20").collect())  # of a bounded sample
    return {r.feature: math.log((r.outside + 1) / (r.inside + 1)) for r in found}


def extract_text(source: str, weights: dict[str, float]) -> str:
    """The main text: one line for each block, its white space collapsed."""
    page = Page(source)
    main = page.main()
    holds, marked = page.holds(main), any(main)
    against = [0.0]
    for k in range(1, len(page.tags)):
        own = max((weights.get(f, 0.0) for f in page.features(k)), default=0.0)
        named = any(map(names_other_text, page.names[k])) and "layout" not in page.names[k]
        if page.tags[k] in NOT_MAIN_ELEMENTS or named or page.tags[k] == "header" and not main[k]:
            own = max(own, 3.0)
        if own < BLAMED_FROM or page.tags[k] == "body" or holds[k] and not main[page.parents[k]]:
            own = 0.0  # an element around the main text isn't blamed for its name
        against.append(max(own, against[page.parents[k]]))
    scores = []
    for element, _, text in page.pieces:
        words = len(text.split())
        if against[element]:
            scores.append(-min(words * against[element], MOST_AGAINST) if not main[element] else -1e-9)
        else:
            scores.append(float(words) if main[element] or not marked else -words * BLAMED_FROM)
    best, chosen, total, begin = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, begin = 0.0, k
        total += score
        if total >= best:
            best, chosen = total, (begin, k + 1)
    blocks: dict[int, list[str]] = {}
    for (_, block, text), score in zip(page.pieces[slice(*chosen)], scores[slice(*chosen)], strict=True):
        if score >= 0:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in code points for every page.

    A null or empty page, or one without text, gives an empty text. Repeated rows are all returned.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [extract_text(source.as_py() or "", weights) for source in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, TEXT_SCHEMA))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(data_path(data_dir, "pages"))
    return extract_pages(pages, learn_weights(pages))
