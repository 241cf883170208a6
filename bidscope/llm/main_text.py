"""Main text of web pages, by comparing pages with their neighbours.

Pages are sorted by host and path, so that neighbours come from one template.
The text lines of a page are aligned with those of the nearest pages before and
after it that are no copies of it, by longest common subsequence, and shared lines are deleted as furniture of
the site. What the markup itself names is not left to comparison: menus,
footers, adverts, forms, scripts and reader comments go, and the lines of an
`article` or `main` element stay, since neighbours often share short paragraphs.
These pages are compared too, and the lines that they share are counted.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is no content, wherever they stand.
FURNITURE = frozenset("nav footer aside form button select dialog menu object iframe canvas audio video svg math head".split())
#: Elements whose content is no markup; only their own end tag ends them.
RAW = frozenset("script style template noscript textarea title xmp noembed noframes".split())
#: Elements inside a line of text; all others begin a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out.
OPTIONAL = frozenset("p li dt dd tr td th thead tbody tfoot option html body".split())
#: Words in a class, id or role that mark furniture, alone or beside words of LAYOUT.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead "
    "menu modal nav navbar navigation newsletter notice paywall popup promo promotion related replies share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget contentinfo complementary search".split()
)
#: Words of class names that say where or how something is shown, but not what it is.
LAYOUT = frozenset(
    "area article articles bar blog block body bottom box buttons col column container content desktop form global group header icons inner items left "
    "links list main mobile outer page panel post posts primary right row secondary section site slot stories thread top wrap wrapper".split()
)
#: Share of words by which copies of a page may differ, such as a date or a counter.
MOST_CHANGED = 0.02

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>?""", re.DOTALL)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for value in _NAMED.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if words & MARKS and words <= MARKS | LAYOUT:
                return True
    return False


class _Places:
    """The articles and furniture elements of a page, as a tree, and where the parser stands in it.

    Each place is named by its number; 0 is the page itself.
    """

    def __init__(self) -> None:
        self.kinds, self.parents, self.closed, self.first = ["page"], [0], [True], [-1]
        self.in_article, self.now = [False], 0

    def enter(self, kind: str, line: int) -> None:
        """Open an article, or furniture named by its tag or marked by a class; `line` is the next line's index."""
        self.kinds.append(kind), self.parents.append(self.now), self.closed.append(False), self.first.append(line)
        self.in_article.append(kind == "article" or self.in_article[self.now])
        self.now = len(self.kinds) - 1

    def content(self, lines: list[tuple[int, str]]) -> tuple[list[str], bool]:
        """The lines (place, text) that are no furniture: those in articles, if there are any."""
        # Per place: whether its text is furniture for good, or until an article begins, and whether an article holds it.
        states, dropped = [(False, False, False)], set()
        for kind, parent, closed, first in list(zip(self.kinds, self.parents, self.closed, self.first))[1:]:
            shut, loose, article = states[parent]
            if kind == "article":
                loose, article = False, article or not shut
            elif closed:
                shut = True
            elif kind == "named":
                loose = True
            else:
                dropped.add(first)
            states.append((shut, loose, article))
        kept = [(states[place][2], text) for k, (place, text) in enumerate(lines) if not any(states[place][:2]) and k not in dropped]
        inside = [text for article, text in kept if article]
        return (inside, True) if inside else ([text for _, text in kept], False)


def text_lines(page: str) -> tuple[list[str], bool]:
    """The page's text, one line per block, without the furniture that its markup names.

    If the page has an `article` or `main` element outside furniture, only the
    lines inside are returned, and the second value is true. Character
    references are decoded, and white space inside a line becomes one space.
    Of furniture that is never closed, an element such as `nav` ends where an
    article begins or with its parent, and one marked by a class after its first line.
    """
    lines: list[tuple[int, str]] = []
    text: list[str] = []
    places, at = _Places(), 0
    stack: list[tuple[str, int]] = []  # open elements, and the place before them or -1
    opened: Counter[str] = Counter()

    def end_line() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            lines.append((places.now, line))

    def leave(closed: bool) -> None:
        tag, before = stack.pop()
        opened[tag] -= 1
        if before >= 0:
            end_line()
            places.closed[places.now], places.now = closed, before

    for m in iter(lambda: _TOKEN.search(page, at), None):
        text.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        closing, tag = bool(m[1]), m[2].lower()
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
        elif tag in VOID:
            text.append(" " if tag == "br" else "")
            if tag not in INLINE and tag != "br":
                end_line()
        elif closing:
            if tag not in INLINE:
                end_line()
                while opened[tag] and stack[-1][0] != tag:
                    leave(stack[-1][0] in OPTIONAL)
            if stack and stack[-1][0] == tag:
                leave(True)
        else:
            if tag not in INLINE:
                end_line()
                while stack and (stack[-1][0] == "p" or stack[-1][0] == tag and tag in OPTIONAL):
                    leave(True)
            kind = "article" if tag in ("article", "main") else "named" if _is_furniture(tag, "", places.in_article[places.now]) else ""
            kind = kind or ("marked" if _is_furniture(tag, m[3], True) else "")
            stack.append((tag, places.now if kind else -1))
            opened[tag] += 1
            if kind:
                end_line()
                places.enter(kind, len(lines))
    text.append(page[at:])
    end_line()
    while stack:
        leave(stack[-1][0] in OPTIONAL)
    return places.content(lines)


def _lengths(a: list[str], b: list[str]) -> Iterator[int]:
    """The rows of the usual table of longest common subsequences, each as one number with a bit unset where the length grows."""
    at: dict[str, int] = {}
    for j, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    yield row
    for line in a:
        # A line that `b` lacks leaves the row as it is.
        if line in at:
            kept = row & at[line]
            row = ((row + kept) | (row - kept)) & full
        yield row


def count_shared(a: list[str], b: list[str]) -> int:
    """Length of a longest common subsequence; holds one row of the table only."""
    row = deque(_lengths(a, b), 1)[0]
    return len(b) - row.bit_count()


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Indices in `a` of a longest common subsequence with `b`."""
    rows = list(_lengths(a, b))
    i, j, found = len(a), len(b), set()
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def are_copies(a: list[str], b: list[str]) -> bool:
    """Whether two pages are equal but for MOST_CHANGED of their words, or one has all lines of the other.

    What copies share says nothing about the site. Pages of much furniture and
    little text of their own are no copies, as their own text differs.
    """
    if a == b:
        return True
    in_a, in_b = Counter(a), Counter(b)
    own_a, own_b = in_a - in_b, in_b - in_a
    if not own_a or not own_b:
        return True
    words = lambda lines: Counter(" ".join(lines).split())
    own_a, own_b = words(own_a.elements()), words(own_b.elements())
    changed = max((own_a - own_b).total(), (own_b - own_a).total())
    return changed <= MOST_CHANGED * max(words(a).total(), words(b).total())


class MainLines(list):
    """The lines of a page's main text, of which a neighbouring page has `repeated`, too."""

    def __init__(self, lines: Iterable[str], repeated: int = 0) -> None:
        super().__init__(lines)
        self.repeated = repeated


class _Run:
    """A run of copies among the pages of a site, and the fullest page of the run before."""

    def __init__(self, marked: bool, before: list[str]) -> None:
        self.marked, self.before, self.full = marked, before, []
        self.pages: list[tuple[object, list[str]]] = []
        self.known: dict[str, str] = {}

    def add(self, row: object, lines: list[str]) -> None:
        # Equal lines of a run are held once, so that long runs need little memory.
        lines = [self.known.setdefault(line, line) for line in lines]
        self.pages.append((row, lines))
        self.full = max(self.full, lines, key=len)

    def compared(self, after: list[str]) -> Iterator[tuple[object, MainLines]]:
        for row, lines in self.pages:
            if self.marked:
                yield row, MainLines(lines, max(count_shared(lines, self.before), count_shared(lines, after)))
            else:
                gone = shared_lines(lines, self.before) | shared_lines(lines, after)
                yield row, MainLines(line for k, line in enumerate(lines) if k not in gone)


def without_furniture(site: Iterable[tuple[object, list[str], bool]]) -> Iterator[tuple[object, MainLines]]:
    """The pages (row, lines, marked) of one site without the lines that they share with others.

    Pages are grouped into runs of copies, and each is compared with the
    fullest page of the run before and of the run after its own. Marked pages
    are compared among themselves, since they show no furniture. Their markup
    vouches for their lines, so those that they share are counted and stay.
    """
    runs = {marked: _Run(marked, []) for marked in (False, True)}
    for row, lines, marked in site:
        run = runs[marked]
        if run.pages and not are_copies(run.full, lines):
            yield from run.compared(lines)
            run = runs[marked] = _Run(marked, run.full)
        run.add(row, lines)
    for run in runs.values():
        yield from run.compared([])


def _differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main text of pages that come sorted by host and path."""

    def out(waiting: list[tuple]) -> pa.RecordBatch:
        rows, texts, repeated = zip(*waiting)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(rows), pa.array(texts, pa.string()), pa.array(repeated, pa.int64())], ["row", "text", "n_repeated"])

    def pages():
        for batch in batches:
            for k in range(batch.num_rows):
                # A copy of the row, since a slice would keep the whole batch in memory.
                yield batch.column("host")[k].as_py(), batch.column("row").take(pa.array([k])), *text_lines(batch.column("html")[k].as_py())

    done, size = [], 0
    for _, site in groupby(pages(), key=lambda p: p[0]):
        for row, lines in without_furniture(page[1:] for page in site):
            done.append((row, "\n".join(lines), lines.repeated))
            size += len(done[-1][1])
            if size > 4 << 20 or len(done) >= 5000:
                yield out(done)
                done, size = [], 0
    if done:
        yield out(done)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL: after the first `://` up to `/`, `?`, `#` or the end, and from there up to `?`, `#` or the end.

    ASCII letters of the host become lower case. Without `://`, and for null, both are empty.
    """
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(part(1), letters.upper(), letters), part(2)


def main_texts(pages: DataFrame, row: Column, url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: columns `row` (any column to carry along), `text` and `n_repeated`.

    `n_repeated` is the number of lines that an article shares with the page before or
    after it, whichever is more. Elsewhere such lines are deleted, so it is 0.

    Blocks are joined by a line feed. A null page counts as empty and has an empty
    text. Repeated rows are kept, and other columns are ignored.

    A page is compared inside its slice of the sorted pages, so the first and
    last pages of a slice have one neighbour; slices may split a large host.
    """
    host, path = split_url(F.col(url))
    given = pages.select(row.alias("row"), host.alias("host"), path.alias("path"), F.coalesce(page, F.lit("")).alias("html"))
    order = ["host", "path", F.xxhash64("html")]
    given = given.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "host", "html")
    return given.mapInArrow(_differ, f"row {given.schema['row'].dataType.simpleString()}, text string, n_repeated bigint")
