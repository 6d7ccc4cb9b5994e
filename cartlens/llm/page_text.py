"""Main text of web pages by consensus of their host.

Pages of one host share their templates. Each page first scores its containers by the text they
hold outside links and boilerplate, and votes for the path of the best one: tags with their
classes, digits generalised, from the root down. Spark counts the votes per host. Then every page
is extracted anew with the winning path of its host that it contains; a page with none of them
falls back on its own best container.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.staging import slices, stored

#: Elements whose content is never text.
RAW = frozenset("script style noscript template textarea title select option svg iframe object canvas math".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Boilerplate by element and by a word in class, id or role.
ASIDE = frozenset("nav header footer aside form menu dialog button".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|header|"
    r"login|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I)
CONTAINERS = frozenset("article main section div td body".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: An opening tag of the key closes an open element of these kinds, if none of the barriers lies between.
CLOSES = {tag: frozenset({"p"}) for tag in BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}} | {
    "li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}),
    "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"}), "tr": frozenset({"tr", "td", "th", "p"})}
BARRIERS = frozenset("article main section div table ul ol dl body nav header footer aside form".split())
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>\"']*+)|<[!?/][^>]*+(?:>|\Z)", re.S)
#: What follows a tag's name: up to a > outside quotes, or up to the first one.
QUOTED_END = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
FIRST_END = re.compile(r"([^>]*+)(?:>|\Z)")
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"\s+")

#: A block of text: its innermost container, its text, and how many of its characters lie in links.
Block = tuple[int, str, int]


class Page:
    """Text blocks of a page outside boilerplate, with the containers around each.

    Broken markup is read as browsers do: open paragraphs, list items and cells end where the next
    one begins, an end tag closes what is left open inside, and stray end tags are ignored. A tag
    cut off by the end of the page is no text. Once a quote stays open up to the end of the page,
    quotes count no more and a tag ends at its first ``>``.

    Time and memory follow the length of the page, however deep its elements nest: paths and
    containers each hold a link to the one around them."""

    def __init__(self, source: str):
        #: Number of each path, by the number of the path around it and its last step.
        self.paths = {(-1, "page"): 0}
        #: Path of each container, and the container around it, which always comes earlier.
        self.containers = [(0, -1)]
        self.blocks: list[Block] = []
        #: Open elements: tag, path, container, depth of the nearest barrier, whether boilerplate,
        #: whether in a link, whether in an article.
        stack: list[tuple[str, int, int, int, bool, bool, bool]] = [("", 0, 0, 0, False, False, False)]
        depths: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        text: list[str] = []
        linked = 0
        quotes = True

        def end_block() -> None:
            nonlocal linked
            if joined := SPACES.sub(" ", "".join(text)).strip():
                self.blocks.append((stack[-1][2], joined, linked))
            text.clear()
            linked = 0

        def close(depth: int) -> None:
            if any(e[0] in BLOCKS for e in stack[depth:]):
                end_block()
            for e in stack[depth:]:
                depths[e[0]].pop()
            del stack[depth:]

        at, size = 0, len(source)
        while at < size:
            found = MARKUP.search(source, at)
            begin = found.start() if found else size
            if begin > at and not stack[-1][4]:
                part = html.unescape(source[at:begin])
                text.append(part)
                linked += len(part) if stack[-1][5] else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            rest = QUOTED_END.match(source, at) if quotes else None
            if not rest:
                quotes = False
                rest = FIRST_END.match(source, at)
            at = rest.end()
            if found[1]:
                if depths[tag]:
                    close(depths[tag][-1])
                continue
            if tag in CLOSES:
                depth = max((depths[t][-1] for t in CLOSES[tag] if depths[t]), default=0)
                if depth > stack[-1][3]:
                    close(depth)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.I).search(source, at)
                at = end.end() if end else size
                continue
            if tag in BLOCKS:
                end_block()
            elif tag == "br":
                text.append(" ")
            if tag in VOID or rest[1].endswith("/") and tag not in BLOCKS:
                continue
            _, path, container, barrier, aside, link, story = stack[-1]
            named = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(rest[1])} if rest[1] else {}
            step = tag + "".join(f".{re.sub(r'[0-9]+', '0', c)}" for c in sorted(named.get("class", "").split()))
            path = self.paths.setdefault((path, step), len(self.paths))
            # The page's own heading may stand in a header inside the article.
            aside = aside or tag in ASIDE and not (tag == "header" and story) \
                or tag not in ("html", "body", "article", "main") and any(ASIDE_WORDS.search(v) for v in named.values())
            if tag in CONTAINERS and not aside:
                self.containers.append((path, container))
                container = len(self.containers) - 1
            depths[tag].append(len(stack))
            stack.append((tag, path, container, len(stack) if tag in BARRIERS else barrier, aside,
                          link or tag == "a", story or tag in ("article", "main")))
        end_block()

    def best(self) -> str:
        """Path of the container with most text of its own, empty if there is none: text counts fully
        for the innermost container and less for each one further out; linked text counts against it."""
        score = [0.0] * len(self.containers)
        for container, text, linked in self.blocks:
            score[container] += len(text) - 2 * linked
        for k in range(len(score) - 1, 0, -1):
            score[self.containers[k][1]] += 0.75 * score[k]
        bonus = {"article": 4.0, "main": 2.0}
        steps = list(self.paths)
        top, first = max((s * bonus.get(steps[path][1].split(".")[0], 1.0), -k)
                         for k, (s, (path, _)) in enumerate(zip(score, self.containers)))
        found = []
        path = self.containers[-first][0] if top > 0 else -1
        while path >= 0:
            path, step = steps[path]
            found.append(step)
        return " ".join(reversed(found))

    def text(self, path: str) -> str:
        """All blocks inside containers of this path, one per line; empty if the page has none."""
        wanted = -1
        for step in path.split(" "):
            wanted = self.paths.get((wanted, step))
            if wanted is None:
                return ""
        inside: list[bool] = []
        for own, outer in self.containers:
            inside.append(own == wanted or outer >= 0 and inside[outer])
        return "\n".join([text for container, text, _ in self.blocks if inside[container]])


def host_paths(pages: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Count each page's vote: ``host`` and ``winners``, the paths that at least ``least_share`` of
    its voting pages chose, most votes first (ties by path)."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            paths = [Page(source).best() if source else "" for source in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = (pages.select("host", "html").mapInArrow(vote, "host string, path string")
             .where("path != ''").groupBy("host", "path").count())
    total = F.sum("count").over(Window.partitionBy("host"))
    return (votes.where(F.col("host").isNotNull()).withColumn("total", total)
            .where(F.col("count") >= least_share * F.col("total"))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("n"), "path"))).alias("w"))
            .select("host", F.col("w.path").alias("winners")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of whole ``pages`` (page_id, url, html; other columns are ignored):
    ``page_id``, ``url`` and ``text``, empty if there is none.

    Null and empty pages give an empty text. Pages without a host in their url, null ones
    included, use their own best container. Repeated rows are extracted each; an empty table
    gives no rows. The call itself counts the votes and keeps them in the shared folder.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            texts = []
            for source, winners in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                page = Page(source or "")
                # A page may lack its host's container, or hold it and leave it empty.
                found = filter(None, map(page.text, winners or []))
                texts.append(next(found, None) or page.text(page.best()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    # Read back from a table, the winners have a known size: as long as Spark may broadcast them, no
    # page is shuffled. Beyond that, the join splits the pages of large hosts by itself.
    winners = stored(host_paths(pages), "host-paths")
    return (pages.join(winners, "host", "left").select("page_id", "url", "html", "winners")
            .mapInArrow(extract, "page_id long, url string, text string"))
