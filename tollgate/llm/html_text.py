"""Main text of web pages, chosen by the text and punctuation ratios of their tag paths."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts, text_or_empty
from tollgate.sources.tables import read_table

#: Tags that begin and end a block of text. Others (links, bold type) are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text and holds no tags; without an end tag they run to the page's end.
RAW = "script|style|textarea|title"
#: Other elements whose content is never part of the text, and those of them that can hold one of their own kind.
SILENT = frozenset("template noscript svg select iframe object button".split())
NESTING = frozenset("template svg object".split())
#: Tags that hold no article text, and those that hold it.
ASIDE = frozenset("aside dialog footer form head header menu nav".split())
MAIN = frozenset("article main".split())
PAGE = frozenset("html body".split())
#: Words in a block's class, id or role that mark it as not part of the article.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promo(?:s|tions?|tional)?|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|replies|respond|sidebar|aside|widget|related|share|social|nav(?:s|bar|igation|links?|menu|list)?|menu|breadcrumbs?|pagination|footer|header|"
    r"masthead|copyright|login|search|contentinfo|complementary)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Blocks that are a piece of running text. Their marks often describe what it says, so only a mark of its own counts there.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption caption".split())
#: Marks that tell how a block is laid out, such as ``with-sidebar``, not what it is.
LAYOUT_WORDS = re.compile(r"(?<![\w-])(?:has|have|no|with|without)[_-][\w-]+", re.IGNORECASE)
#: A tag that closes an open one of the same group when it starts, as browsers do.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: A quote only opens a value after an equals sign. A tag that never closes runs to the page's end, so no part is looked at twice.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>=]++|=)*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")
#: A path is content by itself if its fused ratio is at least this share of the page's best.
SHARE_OF_BEST = 0.05

Path = tuple[str, ...]


def silent_ends(tokens: list[re.Match[str]]) -> dict[int, int]:
    """For the number of each silent element's start tag, where in the page the element ends.

    Elements without an end tag before their parent's are left out, so their content counts as text and none is lost.
    """
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    held: Counter[str] = Counter()
    for i, m in enumerate(tokens):
        tag = (m[3] or "").lower()
        silent = tag in SILENT
        if not silent and tag not in BLOCKS or tag == "svg" and m[4].rstrip().endswith("/"):
            continue
        if held[tag] and (m[2] or silent and tag not in NESTING):
            name = ""
            while name != tag:
                name, start = opened.pop()
                held[name] -= 1
            if m[2] and silent:
                ends[start] = m.end()
        if not m[2]:
            opened.append((tag, i))
            held[tag] += 1
    return ends


def text_blocks(page: str) -> list[tuple[Path, str]]:
    """A page's blocks of text in order, each with its path of block tags from the root.

    A step is the tag with its marks (``div.story``).  Character references are decoded
    after the markup is gone; white space becomes single spaces.
    """
    path: list[str] = []
    parts: list[str] = []
    out: list[tuple[Path, str]] = []

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append((tuple(path), text))
            parts.clear()

    at = 0
    tokens = list(TOKEN.finditer(page))
    ends = silent_ends(tokens) if any((m[3] or "").lower() in SILENT for m in tokens) else {}
    for i, m in enumerate(tokens):
        if m.start() < at:
            continue
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = ends.get(i, m.end())
        tag = (m[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        tags = [step.partition(".")[0] for step in path]
        if m[2]:
            if tag in tags:
                del path[len(tags) - 1 - tags[::-1].index(tag) :]
            continue
        if tags and tags[-1] in SIBLINGS.get(tag, ()) or tags and tags[-1] == "p":
            path.pop()
        marks = " ".join(filter(None, (v for found in MARKS.findall(m[4]) for v in found))) if m[4] else ""
        if not m[4].rstrip().endswith("/"):
            path.append(f"{tag}.{marks}" if marks else tag)
    parts.append(page[at:])
    flush()
    return out


@lru_cache(maxsize=10_000)
def _is_aside(step: str) -> bool:
    """Whether a step marks a menu, advert and the like. Marks on the page itself say nothing about its text."""
    tag, _, marks = step.partition(".")
    if tag in MAIN or tag in PAGE:
        return False
    if tag in TEXT_TAGS:
        return any(ASIDE_WORDS.fullmatch(mark) for mark in marks.split())
    return tag in ASIDE or bool(marks and ASIDE_WORDS.search(LAYOUT_WORDS.sub(" ", marks)))


def _asides(path: Path) -> list[int]:
    """The steps of a path that mark menus, adverts and the like. The header of an article holds its headline and stays."""
    found = [i for i, step in enumerate(path) if _is_aside(step)]
    article = next((i for i, step in enumerate(path) if step.partition(".")[0] == "article"), len(path)) if found else 0
    return [i for i in found if not (i > article and path[i] == "header")]


def article_paths(ratios: dict[Path, float], letters: dict[Path, int]) -> set[Path]:
    """The paths that lie in no block marked as a menu, advert and the like.

    Some marked blocks hold the article: one around ``main``, a form with most of the page's text, and blocks
    beside which no unmarked path has a ratio near their own best.  They are passed over, and judged by what is inside.
    """
    numbers: dict[Path, int] = {}
    marked: dict[Path, list[int]] = {}
    inside: dict[int, int] = defaultdict(int)
    best: dict[int, float] = defaultdict(float)
    around = set()
    for path, ratio in ratios.items():
        blocks = [path[: i + 1] for i in _asides(path)]
        marked[path] = [numbers.setdefault(block, len(numbers)) for block in blocks]
        last_main = max((i for i, step in enumerate(path) if step.partition(".")[0] == "main"), default=0) if blocks else 0
        for block, number in zip(blocks, marked[path]):
            inside[number] += letters[path]
            best[number] = max(best[number], ratio)
            if len(block) <= last_main:
                around.add(number)
    tags = [block[-1].partition(".")[0] for block in numbers]
    half = sum(letters.values()) / 2
    asides = {n for n, tag in enumerate(tags) if n not in around and not (tag == "form" and inside[n] > half)}
    while True:
        outermost = {path: next((n for n in blocks if n in asides), None) for path, blocks in marked.items()}
        free = {path for path, n in outermost.items() if n is None}
        near = max((ratios[path] for path in free), default=0.0)
        passed = {n for n in outermost.values() if n is not None and tags[n] not in ASIDE and near < SHARE_OF_BEST * best[n]}
        if not passed:
            return free
        asides -= passed


def _common(a: Path, b: Path) -> int:
    """How many steps two paths have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def content_blocks(best: Path, chosen: set[Path]) -> set[Path]:
    """The blocks that hold the article, from its best path and others of a high ratio.

    The innermost ``article`` or ``main`` around the best path is one; without it, the block within the page around
    the best path and the others near it, of which a ``section`` is only a part.  Chosen paths elsewhere bring their own parent.
    """
    parent = best[:-1]
    main = max((i + 1 for i, step in enumerate(best) if step.partition(".")[0] in MAIN), default=0)
    page = sum(step.partition(".")[0] in PAGE for step in parent)
    common = {path: _common(path[:-1], parent) for path in chosen}
    size = main or min((n for n in common.values() if n > page), default=len(parent))
    while not main and size > page + 1 and best[size - 1].partition(".")[0] == "section":
        size -= 1
    return {best[:size]} | {path[:-1] for path, n in common.items() if n < len(path) - 1}


def content_paths(blocks: list[tuple[Path, str]]) -> set[Path]:
    """The tag paths that hold a page's main text.

    Letters and punctuation marks per block are summed over each path and smoothed
    with those of everything below its parent, so a headline is judged with the paragraphs
    beside it.  The two ratios are fused by multiplying, weighted by what the path's
    tags say, and compared with the page's best path.  The blocks that hold the best paths are then kept
    whole but for what is marked as aside, so short lists, cells and quotes stay with long paragraphs.
    """
    by_path: dict[Path, list[int]] = defaultdict(lambda: [0, 0, 0])
    by_parent: dict[Path, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text in blocks:
        marks = len(PUNCTUATION.findall(text))
        for total in (by_path[path], by_parent[path[:-1]]):
            total[0] += len(text)
            total[1] += marks
            total[2] += 1
    fused = {}
    for path, (letters, marks, n) in by_path.items():
        near_letters, near_marks, near = by_parent[path[:-1]]
        length = (letters / n + near_letters / near) / 2
        points = (marks / n + near_marks / near) / 2
        fused[path] = length * (1 + points)
    free = article_paths(fused, {path: total[0] for path, total in by_path.items()})
    fused = {path: fused[path] * 4.0 ** sum(step.partition(".")[0] in MAIN for step in path) for path in free}
    if not fused:
        return set()
    best = max(fused, key=fused.__getitem__)
    chosen = {path for path, ratio in fused.items() if ratio >= SHARE_OF_BEST * fused[best]}
    blocks_by_size: dict[int, set[Path]] = defaultdict(set)
    for block in content_blocks(best, chosen):
        blocks_by_size[len(block)].add(block)
    return chosen | {path for path in fused if any(path[:size] in found for size, found in blocks_by_size.items())}


def main_text(page: str) -> str:
    blocks = text_blocks(page)
    chosen = content_paths(blocks)
    return "\n".join(text for path, text in blocks if path in chosen)


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Every page's columns ``keep`` and its main ``text``: one line per block, in page order.

    A page is judged by itself, in one pass over the table.  Pages without text, or null, give
    an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(t.as_py()) for t in batch["text"]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    rows = pages.select(*keep, text_or_empty(html_col).alias("text"))
    return map_texts(rows, run, rows.schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
