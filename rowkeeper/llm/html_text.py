"""Main text of web pages, by two passes over their blocks.

The first pass decides on blocks by their share of stop words, their length and their share
of link text. Blocks too short or too odd to tell stay open; the second pass gives each the
verdict of its nearest decided neighbour.

Elements and class names are hints. They take parts beside the article out, unless such a
part turns out to hold the article, and an article element bounds the text only if it has
most of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeeper.llm.tables import read

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have in is it not of on or that the this to was were which with
    als auch auf das dem den der des die ein eine einer für im ist mit nicht sich und von zu
    au aux avec ce dans de du elle en est et il la le les ou par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y""".split()
)
#: Elements whose text is never shown as text, and those that can't hold an article's text.
UNSEEN = frozenset("script style noscript template head title svg iframe object textarea select button".split())
#: Of these, the ones whose content has no tags, so that only their own end tag or the page's end closes them.
RAW = frozenset("script style title textarea".split())
#: What can stand in head; all else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements that end an svg, or another unseen element without an end tag, before them.
FLOW = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table ul".split()
)
ASIDE = frozenset("nav aside footer form menu dialog header".split())
MAIN = frozenset("article main".split())
#: Elements inside a block's text; all others end it.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that name parts beside the article, and first words that say what a part has, not what it is.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|repl(?:y|ies)|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
HAS_NAMES = re.compile(r"(?:^|(?<=\s))(?:with|without|has|no|is|show|hide)[_-]\S*", re.I)
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notices?|"
    r"pagination|popup|promo\w*|related|repl(?:y|ies)|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: A comment, declaration or tag; one that the page's end cuts off counts too.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.S)
SPACE = re.compile(r"[\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\W\d_]+")

#: A block with more of its characters in links is no main text; with fewer words than LONG or few stop words it stays open.
MOST_LINKS, LONG, STOP_SHARE = 0.5, 10, 0.1


class Part(NamedTuple):
    """Where a block stands: the elements around it that seem to be beside the article, from the outermost, and what they hold."""

    unseen: bool = False
    beside: tuple[int, ...] = ()  # by place of their tag in the page
    main: bool = False  # inside an article or main element
    doubtful: frozenset[int] = frozenset()  # of beside, those that may hold the article all the same


class Block(NamedTuple):
    text: str
    links: float  # share of its characters in links
    part: Part


def page_blocks(page: str) -> list[Block]:
    """The blocks of text that a page shows, in page order."""
    blocks: list[Block] = []
    open_: list[tuple[str, Part]] = []  # element and the part it makes
    text: list[str] = []
    linked = [0, 0]  # open links, and their characters in this block
    unclosed: set[str] = set()  # unseen elements without an end tag in the rest of the page

    def part() -> Part:
        return open_[-1][1] if open_ else Part()

    def end_block() -> None:
        whole = SPACE.sub(" ", "".join(text)).strip(" ")
        if whole and not part().unseen:
            blocks.append(Block(whole, min(1.0, linked[1] / len(whole)), part()))
        text.clear()
        linked[1] = 0

    def add(raw: str) -> None:
        if open_ and open_[-1][0] == "head" and raw.strip():
            open_.pop()
        if raw and not part().unseen:
            said = html.unescape(raw)
            text.append(said)
            linked[1] += len(said) * (linked[0] > 0)

    at = 0
    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not name:
            continue
        if not closing:
            if open_ and open_[-1][0] == "head" and name not in IN_HEAD:
                open_.pop()
            drawn = [e for e, _ in open_ if e in ("svg", "foreignobject")] if part().unseen else []
            if attributes.endswith("/") and (name == "svg" or drawn):
                continue
            if name in FLOW and part().unseen and drawn[-1:] != ["foreignobject"]:
                while part().unseen:
                    open_.pop()
        if name == "br":
            text.append(" ")
        if name == "a":
            linked[0] = 0 if closing else 1
        names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)) if not closing else ""
        beside = bool(names and name not in ("html", "body") and ASIDE_NAMES.search(HAS_NAMES.sub("", names)))
        if name in INLINE and not beside and not (closing and any(e == name for e, _ in open_)):
            continue
        end_block()
        if closing:
            if any(e == name for e, _ in open_):
                while open_.pop()[0] != name:
                    pass
        elif name in UNSEEN:
            close = None if name in ("head", "svg") or name in unclosed else re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
            if close:
                at = close.end()
            elif name in RAW:
                at = len(page)
            else:
                unclosed.add(name)
                open_.append((name, Part(unseen=True)))
        elif name not in VOID:
            if name == "p" and open_ and open_[-1][0] == "p":
                open_.pop()
            here = part()
            if not here.unseen:
                if name in MAIN and not beside:
                    here = here._replace(main=True, doubtful=frozenset(here.beside))
                elif beside or name in ASIDE and not (name == "header" and here.main):
                    doubtful = here.doubtful | {at} if name == "form" or name in MAIN else here.doubtful
                    here = here._replace(beside=(*here.beside, at), doubtful=doubtful)
            open_.append((name, here))
    add(page[at:])
    end_block()
    return blocks


def is_prose(block: Block) -> bool | None:
    """The first pass: True for main text, False for links, None where the block alone can't tell."""
    words = LETTERS.findall(block.text.lower())
    if block.links > MOST_LINKS:
        return None if block.part.main else False
    return True if len(words) >= LONG and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def candidates(blocks: list[Block], verdicts: list[bool | None]) -> list[int]:
    """The places of the blocks that aren't beside the article.

    A part that seemed to be beside it, but may hold it and has more prose than all that is left, counts as left too.
    """
    size = [len(b.text) if v else 0 for b, v in zip(blocks, verdicts, strict=True)]
    cleared: set[int] = set()
    while True:
        around = [next((e for e in b.part.beside if e not in cleared), None) for b in blocks]
        left = [i for i, e in enumerate(around) if e is None]
        held: Counter[int] = Counter()
        for i, e in enumerate(around):
            if e in blocks[i].part.doubtful:
                held[e] += size[i]
        most = max(held, key=held.__getitem__, default=None)
        if most is None or held[most] <= sum(size[i] for i in left):
            break
        cleared.add(most)
    main = [i for i in left if blocks[i].part.main]
    return main if main and 2 * sum(size[i] for i in main) >= sum(size[i] for i in left) else left


def main_text(page: str | None) -> str:
    """The main text's blocks, joined by an empty line. Without a decided block, all that may be main text is."""
    blocks = page_blocks(page or "")
    verdicts = [is_prose(b) for b in blocks]
    places = candidates(blocks, verdicts)
    decided = [n for n, i in enumerate(places) if verdicts[i] is not None]
    kept, after = [], 0
    for n, i in enumerate(places):
        while after < len(decided) and decided[after] < n:
            after += 1
        near = decided[max(0, after - 1) : after + 1]
        if not near or verdicts[places[min(near, key=lambda m: (abs(m - n), not verdicts[places[m]]))]]:
            kept.append(blocks[i].text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """pages with a column text, the main text of the html column; empty if that is null or has none.

    Repeated rows are treated alike. A column of pages named text is replaced; all others stay.
    """
    others = [c for c in pages.columns if c not in (html_column, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(page.as_py()) for page in part.column(0)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], texts], [*others, "text"])

    schema = pages.select(*others).withColumn("text", F.lit("")).schema
    return pages.select(html_column, *others).mapInArrow(run, schema)


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
