"""Main text of web pages, found with wrappers inferred from pages of the same host.

Pages of a host share a template. Their blocks of text are aligned by the elements
that hold them: elements that only some pages have are optional, runs of the same
element become a repeated group, text that the pages agree on is fixed, and text
that differs is a slot. The result is a regular expression without unions, the
host's wrapper. Fixed text is template; the article is what stands in slots. Where
pages mark their articles with article or main elements, only these are read, and
their headings stay even if all pages share them. Elements whose tag, class or role
says that they hold menus, comments, adverts and the like are left out. These rules
are the same for hosts of every size.

All pages take part, those of one URL once. Each task aligns its own pages and
passes the wrapper on as rows of places, texts and page counts, which Spark adds up.
Only fixed text of the template is kept for a host, so its size doesn't grow with
the number of pages.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm.tables import sent
from diamondcast.session import new_work_dir

# Elements without an end tag; elements whose start ends an open one of the same kind.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = set("p li dt dd tr td th option".split())
# Elements inside a line of text; all others start a new block.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time "
             "tt u var wbr ins del big label".split())
# Elements that never hold text of the article, and such whose content isn't markup.
SKIPPED = set("head template iframe object svg canvas audio video nav footer aside form "
              "button select menu dialog".split())
RAW = set("title script style noscript textarea".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Words in class or role that mark parts beside the article.
MARKS = set("ad ads advert adverts advertisement advertising banner sponsored sponsor promo promotion cookie cookies "
            "consent popup modal overlay newsletter subscribe share sharing sidebar complementary menu nav navbar "
            "navigation breadcrumb breadcrumbs footer contentinfo comment comments reply replies disqus toolbar pagination "
            "pager".split())
COMMENTS = set("comment comments reply replies".split())
# A header with one of these words is the article's own.
OWN = set("article content entry post story".split())
ARTICLES = ("article", "main")
# Fixed text is on so many pages and on so many percent of those that have its place, and the place on so many
# percent of all.
SHARED_PAGES = 5
FIXED_PERCENT = 90
PLACE_PERCENT = 10
# Pages of one host, and characters of all pages, that a task aligns before it passes their wrappers on.
HELD_PAGES = 64
HELD_CHARS = 1 << 24

_NAME = re.compile(r"</?([a-zA-Z][\w:-]*)")
_STOP = re.compile(r""">|=\s*["']""")
_WORDS_OF = re.compile(r"(?<![\w-])(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts and tags of a page: ("", "", text), ("<", tag, attributes) and (">", tag, "").

    Comments, scripts and styles are left out. A tag ends at the first ">" outside
    of quoted values; once a quote turns out not to end, at the first ">". So the page is
    read forward in one go, whatever it holds.
    """
    at, size, quotes = 0, len(page), True
    last = page.rfind(">")
    while at < size:
        start = page.find("<", at)
        start = size if start < 0 else start
        if start > at:
            yield "", "", page[at:start]
        if page.startswith(("<!", "<?"), start):
            mark = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(mark, start + 2)
            at = size if end < 0 else end + len(mark)
            continue
        name = _NAME.match(page, start) if start < last else None
        if not name:
            if start < size:
                yield "", "", "<"
            at = start + 1
            continue
        end = name.end()
        while quotes:
            stop = _STOP.search(page, end)
            if stop and stop[0] == ">":
                end = stop.start()
                break
            end = page.find(stop[0][-1], stop.end()) + 1 if stop else 0
            quotes = end > 0
        if not quotes:
            end = page.find(">", name.end())
        tag, at = name[1].lower(), end + 1
        if page[start + 1] == "/":
            yield ">", tag, ""
        elif tag in RAW:
            close = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = close.end() if close else size
        else:
            yield "<", tag, page[name.end() : end]


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """Token stream of a page: ("<", label), (">", tag) and ("", text).

    A label is the tag followed by the words of its class and role. Missing end tags are added.
    """
    stack: list[str] = []
    held: Counter[str] = Counter()

    def close(count: int) -> Iterator[tuple[str, str]]:
        for _ in range(count):
            top = stack.pop()
            held[top] -= 1
            yield ">", top

    for kind, tag, value in pieces(page):
        if not kind:
            yield "", value
        elif kind == ">":
            if held[tag]:
                yield from close(1 + next(i for i, t in enumerate(reversed(stack)) if t == tag))
        else:
            if tag in SELF_CLOSING and held[tag]:
                above = next(i for i, t in enumerate(reversed(stack)) if t == tag or t not in INLINE)
                if stack[-1 - above] == tag:
                    yield from close(1 + above)
            words = [w.lower() for found in _WORDS_OF.findall(value) for w in _WORD.findall("".join(found))]
            yield "<", " ".join([tag, *(words if tag not in ("html", "body") else ())])
            if tag in VOID or value.endswith("/"):
                yield ">", tag
            else:
                stack.append(tag)
                held[tag] += 1
    yield from close(len(stack))


def serves_site(label: str, in_article: bool) -> bool:
    """Whether an element holds menus, notices, comments and the like, by its tag, class or role."""
    tag, *words = label.split(" ")
    if tag in SKIPPED or tag == "header":
        return tag in SKIPPED or not in_article
    if tag in ARTICLES:
        return not COMMENTS.isdisjoint(words)
    if tag in HEADINGS or tag in ("html", "body"):
        return False
    # "side-bar" is a sidebar, too.
    words += [a + b for a, b in zip(words, words[1:], strict=False)]
    return not MARKS.isdisjoint(words) or ("header" in words and not in_article and OWN.isdisjoint(words))


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """Block elements and their lines of text: ("<", label), (">", tag) and ("", text).

    Elements that serve the site are left out. Character references are decoded,
    and white space inside a line is one space.
    """
    line: list[str] = []
    skipped = articles = 0
    for kind, value in tokens(page):
        if not kind:
            if not skipped:
                line.append(value)
            continue
        tag = value.split(" ")[0]
        block = tag not in INLINE
        if block and line:
            if text := " ".join(html.unescape("".join(line)).split()):
                yield "", text
            line.clear()
        if kind == "<" and (skipped or serves_site(value, articles > 0)):
            skipped += 1
        elif skipped:
            skipped -= 1
        elif block:
            articles += (tag in ARTICLES) * (1 if kind == "<" else -1)
            yield kind, value
    if text := " ".join(html.unescape("".join(line)).split()):
        yield "", text


# A wrapper element is [fewest, most, pages, texts, children]: how often it occurs
# in its parent, the pages on which it has text of its own, the pages that have
# each text, and the elements in it by label, in page order.


def page_wrapper(page: str) -> list:
    """The wrapper of a single page; runs of like elements become one repeated group."""
    root = [1, 1, 0, {}, {}]
    path = [root]
    counts: list[dict] = [{}]
    for kind, value in blocks(page):
        here = path[-1]
        if kind == "<":
            child = here[4].setdefault(value, [0, 0, 0, {}, {}])
            counts[-1][value] = counts[-1].get(value, 0) + 1
            path.append(child)
            counts.append({})
        elif kind == ">":
            _close(here, counts.pop())
            path.pop()
        else:
            here[2] = here[3][value] = 1
    _close(root, counts[0])
    return root


def _close(element: list, counts: dict) -> None:
    for label, child in element[4].items():
        n = counts.get(label, 0)
        child[0] = min(child[0], n) if child[1] else n
        child[1] = max(child[1], n)


def align(one: list, two: list) -> list:
    """Wrapper that fits what either wrapper fits, made from both.

    Elements match by label in order; one that the other side lacks becomes
    optional where it stands. Texts are added up in the first wrapper.
    """
    todo = [(one, two)]
    while todo:
        a, b = todo.pop()
        a[0], a[1], a[2] = min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2]
        for text, pages in b[3].items():
            a[3][text] = a[3].get(text, 0) + pages
        # What only the second has stands before the next element that both have.
        children: dict = {}
        right = iter(b[4].items())
        for label, child in a[4].items():
            if label in b[4]:
                for other, found in right:
                    if other == label:
                        break
                    if other not in a[4]:
                        found[0] = 0
                        children[other] = found
                todo.append((child, b[4][label]))
            else:
                child[0] = 0
            children[label] = child
        for other, found in right:
            if other not in a[4]:
                found[0] = 0
                children[other] = found
        a[4] = children
    return one


def expression(wrapper: list) -> str:
    """The wrapper as a regular expression over tags, ``#`` standing for a text slot."""
    out = " ".join(wrapper[3]) if all(n == wrapper[2] for n in wrapper[3].values()) else "#"
    for label, child in wrapper[4].items():
        mark = {(1, 1): "", (0, 1): "?"}.get((child[0], child[1]), "+" if child[0] else "*")
        body = f"<{label}>{expression(child)}</{label.split(' ')[0]}>"
        out += f"({body}){mark}" if mark else body
    return out


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _place(above: int, label: str) -> int:
    """Key of the place of an element below another place."""
    return _key(f"{above} {label}")


def wrapper_rows(wrapper: list) -> Iterator[tuple[int, int | None, int]]:
    """The texts of a wrapper: (place, text, pages), and for each place a row without text."""
    todo = [(0, wrapper)]
    while todo:
        place, (_, _, pages, texts, children) = todo.pop()
        if pages:
            yield place, None, pages
            for text, n in texts.items():
                yield place, _key(text), n
        todo += [(_place(place, label), child) for label, child in children.items()]


def article_text(page: str, fixed: frozenset[str] = frozenset()) -> str:
    """Text of the article, in page order, its blocks joined by a space.

    ``fixed`` has the template's texts as "place:text". If the page has article or
    main elements, all of them are read and nothing else.
    """
    places, tags, articles = [0], [""], 0
    inside: list[str] = []
    outside: list[str] = []
    has_article = False
    for kind, value in blocks(page):
        if kind == "<":
            places.append(_place(places[-1], value) if fixed else 0)
            tags.append(value.split(" ")[0])
            articles += tags[-1] in ARTICLES
        elif kind == ">":
            places.pop()
            articles -= tags.pop() in ARTICLES
        else:
            has_article |= articles > 0
            template = fixed and f"{places[-1]}:{_key(value)}" in fixed
            if articles and (tags[-1] in HEADINGS or not template):
                inside.append(value)
            elif not articles and not template:
                outside.append(value)
    return " ".join(inside if has_article else outside)


def _host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def _one_per_url(pages: DataFrame) -> DataFrame:
    """(url, html) with one page for each URL; pages without a URL stay."""
    path = new_work_dir(pages.sparkSession, "urls")
    pages.where("url IS NOT NULL").groupBy("url").count().where("count > 1").select("url").write.parquet(path)
    repeated = pages.sparkSession.read.parquet(path)
    if repeated.isEmpty():
        return pages
    repeated = sent(repeated)
    return pages.join(repeated, "url", "left_anti").union(pages.join(repeated, "url", "left_semi").dropDuplicates(["url"]))


def infer_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Fixed text of every host's wrapper over all its pages: (host, pages, fixed).

    ``pages`` counts those with text, copies under one URL once, and ``fixed`` lists "place:text" keys. A
    place that few pages have belongs to these pages and not to the template.
    """

    def per_task(batches):
        held: dict[str, list] = {}
        size = 0
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = page_wrapper(page or "")
                if not (own[2] or own[4]):
                    continue
                count, wrapper = held.pop(host, (0, None))
                held[host] = count + 1, align(wrapper, own) if wrapper else own
                size += len(page)
                if count + 1 == HELD_PAGES:
                    yield _rows({host: held.pop(host)})
                if size > HELD_CHARS:
                    yield _rows(held)
                    held, size = {}, 0
        yield _rows(held)

    def _rows(held):
        rows = [(host, None, None, count) for host, (count, _) in held.items()]
        rows += [(host, *row) for host, (_, wrapper) in held.items() for row in wrapper_rows(wrapper)]
        host, place, text, count = zip(*rows, strict=True) if rows else ((), (), (), ())
        return pa.record_batch({"host": pa.array(host, pa.string()), "place": pa.array(place, pa.int64()),
                                "text": pa.array(text, pa.int64()), "pages": pa.array(count, pa.int64())})

    read = _one_per_url(pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html"))).select(
        _host("url").alias("host"), "html")
    rows = read.mapInArrow(per_task, "host string, place long, text long, pages long")
    path = new_work_dir(pages.sparkSession, "wrappers")
    # Texts and places of few pages are no template, and most rows are such.
    rows.groupBy("host", "place", "text").agg(F.sum("pages").alias("n")).where(
        (F.col("n") >= SHARED_PAGES) | F.col("place").isNull()).write.parquet(path)
    rows = pages.sparkSession.read.parquet(path)
    hosts = rows.where("place IS NULL").select("host", F.col("n").alias("pages"))
    places = rows.where("place IS NOT NULL AND text IS NULL").select("host", "place", F.col("n").alias("having"))
    common = places.join(hosts, "host").where(100 * F.col("having") >= PLACE_PERCENT * F.col("pages"))
    texts = rows.where("text IS NOT NULL").join(common.drop("pages"), ["host", "place"]).where(
        100 * F.col("n") >= FIXED_PERCENT * F.col("having"))
    fixed = texts.groupBy("host").agg(F.array_join(F.sort_array(F.collect_list(
        F.concat_ws(":", "place", "text"))), " ").alias("fixed"))
    return hosts.join(fixed, "host", "left").select("host", "pages", F.coalesce("fixed", F.lit("")).alias("fixed"))


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                     html_col: str = "html") -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars).

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by one space. Null and empty pages, and pages without
    text, give an empty text. Very long pages, deep nesting and unclosed tags are read
    in full. Pages whose URL names no host form one group.
    Repeated rows stay.
    """

    def run(batches):
        keys = functools.lru_cache(64)(lambda fixed: frozenset(fixed.split()))
        for batch in batches:
            made = []
            for page, fixed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                text = article_text(page or "", keys(fixed or ""))
                # Where all pages are copies of one, all their text is fixed.
                made.append(text or article_text(page or ""))
            yield pa.record_batch({
                "page_id": batch.column(0), "url": batch.column(1), "text": pa.array(made, pa.string()),
                "n_chars": pa.array(map(len, made), pa.int64()),
            })

    templates = infer_templates(pages, url_col, html_col)
    read = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html"), _host(url_col).alias("host"))
    return read.join(templates, "host", "left").select("page_id", "url", "html", "fixed").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
