"""Text operators on small rows that the tests make up, odd ones included."""

import hashlib
import html
import os
import re
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from diamondcast.llm import (
    bpe, components, decontamination, exact, jaccard, language, quality, shards, toxicity, urls, wrappers,
)

WORDS = [f"word{i}" for i in range(60)]


def docs_of(spark, texts, start=0):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(start + i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard long")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text, n=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def linked(texts, similarity=80):
    """Component of every text by comparing all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def variants():
    base = " ".join(WORDS)
    near = [" ".join(w if i != k else "other" for i, w in enumerate(WORDS)) for k in (0, 1, 30, 59)]
    far = [" ".join([*WORDS[: 60 - k], *[f"new{k}x{i}" for i in range(k)]]) for k in (3, 6, 12, 25, 50)]
    chain = [" ".join([*WORDS[k:], *[f"tail{i}" for i in range(k)]]) for k in range(0, 40, 4)]
    return [base, base.upper(), None, "", " \t", "one two", "One  two", "one two three four", base, *near, *far, *chain,
            "a b c d e", "é ü " * 40, "x" * 5000]


@pytest.mark.parametrize("task_shingles", [2_000_000, 150])
def test_near_duplicates_equal_all_pairs(spark, task_shingles):
    texts = variants()
    rows = jaccard.link_documents(docs_of(spark, texts), task_shingles=task_shingles).collect()
    found = {r["doc_id"]: r for r in rows}
    assert [found[i]["component_id"] for i in range(len(texts))] == linked(texts)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_near_duplicates_with_repeated_and_null_ids(spark):
    one, two, three = (" ".join(f"{k}{i}" for i in range(60)) for k in ("a", "b", "c"))
    rows = [(5, one), (5, two), (5, two), (2, one + " end"), (3, two + " end"), (None, three), (None, three), (4, three + " end")]
    found = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = sorted(((r["doc_id"], r["component_id"]) for r in found), key=repr)
    assert pairs == [(2, 2), (3, 3), (4, 4), (5, 2), (5, 3), (5, 3), (None, 4), (None, 4)]


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard.link_documents(docs_of(spark, ["a"]).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components.components(links.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long")))
    roots = dict(map(tuple, found.collect()))
    assert all(roots[i] == 0 for i in range(1, 200)) and roots[901] == 900


@pytest.mark.parametrize("capacity", [1 << 20, 2])
def test_exact_duplicates(spark, capacity):
    texts = variants()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i)
    for r in exact.duplicate_groups(docs_of(spark, texts), capacity=capacity).collect():
        same = groups[lower(texts[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(lower(texts[r["doc_id"]]).encode()).hexdigest()
    assert exact.duplicate_groups(docs_of(spark, ["a"]).limit(0)).collect() == []


def test_directory_splits_only_full_buckets(spark):
    keys = spark.createDataFrame([(i << 61,) for i in range(4)] + [(i,) for i in range(3)], "key long").distinct()
    buckets = {r["slot"]: r["bucket"] for r in exact.directory(keys, capacity=3).collect()}
    assert len(set(buckets.values())) > 1 and set(buckets.values()) <= set(range(1 << 16))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [None, "", "a", "a", *["é" * k for k in range(200)], "a"]
    rows = shards.assign_shards(docs_of(spark, texts), 4).collect()
    size, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        groups[texts[r["doc_id"]] or ""].add(r["shard"])
    assert len(rows) == len(texts) and max(size.values()) - min(size.values()) <= 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    assert shards.assign_shards(docs_of(spark, ["a"]).limit(0)).collect() == []


def test_url_verdicts(spark):
    cases = {
        "https://www.Example.com/en/a?x#y": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("example.com/en/", "block"), "http://example.com/english": ("com/", "allow"),
        "http://notexample.com/en/1": ("com/", "allow"), "x://a.net/es/b": ("net/es/", "block"),
        "http://a.net": (None, "allow"), "no host": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    rules = spark.createDataFrame(urls.RULES, "rule string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert urls.judge_urls(pages, rules.limit(0)).where("rule IS NULL").count() == len(cases)


def test_benchmark_passages(spark):
    item = " ".join(WORDS[:30])
    texts = [f"before it {item.upper()} and after", item.replace(" ", "\n"), " ".join(WORDS[:20]), None, "", "tiny item",
             item.replace("word0 ", "changed "), "nothing here " * 50]
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1), (5, 2), (6, 1)}
    assert {r["first_word"] for r in found if r["doc_id"] == 0} == {2}
    assert decontamination.contaminated(docs_of(spark, texts), items.limit(0)).collect() == []


def test_token_ids_equal_the_reference_encoder(spark):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    encoder = tiktoken.Encoding("same", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["I've  been\n\n there ", "ÉÀ 漢字仮名 🙂🙂", None, "", "aaaaaaaaaaaa" * 20, "<|endoftext|>", "\x00 \t", "1234567"]
    for r in bpe.round_trip(docs_of(spark, texts), ranks).collect():
        text = texts[r["doc_id"]] or ""
        ids = b"".join(i.to_bytes(4, "little") for i in encoder.encode_ordinary(text))
        assert bytes(r["ids"]) == ids and r["n_tokens"] == len(ids) // 4
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_language_on_held_out_texts(spark):
    parts = {"aa": ["ba", "bo", "bu", "da"], "zz": ["xi", "xé", "ki", "ze"]}
    rows = [(i, " ".join(parts[k][(i * j) % 4] + parts[k][j % 4] for j in range(3 + i % 30)), k)
            for i in range(200) for k in [("aa", "zz")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(docs.where("doc_id < 100"))
    found = language.predict_language(docs.where("doc_id >= 100"), model).collect()
    assert all(r["lang_pred"] == ("aa", "zz")[r["doc_id"] % 2] and 0 <= r["score"] <= 1 for r in found)
    odd = language.predict_language(docs_of(spark, [None, "", "12 !?", "—"]), model).collect()
    assert {r["lang_pred"] for r in odd} == {"und"}
    assert language.train_language(docs.limit(0)) == b""


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_held_out_texts(spark, kind):
    module = {"quality": quality, "toxic": toxicity}[kind]
    train, score = (quality.train_quality, quality.score_quality) if kind == "quality" else (
        toxicity.train_toxicity, toxicity.score_toxicity)
    texts = [" ".join([*(WORDS[(i * j) % 60] for j in range(30)), "marker" if i % 3 == 0 else "plain"]) for i in range(600)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], f"doc_id long, {kind} int")
    model = train(docs, labels)
    rows = score(docs.where("doc_id >= 400"), model).collect()
    assert all((r["score"] >= module.THRESHOLD) == (r["doc_id"] % 3 == 0) for r in rows)
    assert rows[0]["key"] == "x"
    odd = score(docs_of(spark, [None, ""]), train(docs, labels.limit(0))).collect()
    assert [r["score"] for r in odd] == [0.5, 0.5]


def page(body, extra=""):
    return f"<html><head><title>T</title></head><body><nav>Menu</nav>{extra}{body}<footer>F</footer></body></html>"


def test_articles_of_marked_and_plain_templates(spark):
    marked = [page(f"<article><h1>Title {i}</h1><p>One <b>bo</b>ld &amp; two\n {i}<p>Next<br>line</p>"
                   "<aside>Notice</aside><div class='user-comments'>Nice!</div></article>") for i in range(3)]
    plain = [page(f"<div class='side bar'>Links</div><div id=story><h2>Head {i}</h2><p>{'text %d ' % i * 30}</p></div>",
                  "<script>var a = '<p>no</p>';</script>") for i in range(3)]
    rows = [(i, f"http://a.org/{i}", h) for i, h in enumerate(marked)]
    rows += [(10 + i, f"http://b.org/{i}", h) for i, h in enumerate(plain)]
    rows += [(20, None, None), (21, "http://a.org/2", ""), (22, "http://c.org", "<p>unclosed <article><p>A &lt; b")]
    found = {r["page_id"]: r for r in wrappers.extract_articles(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(3):
        assert found[i]["text"] == f"Title {i} One bold & two {i} Next line"
        assert found[10 + i]["text"] == f"Head {i} " + " ".join([f"text {i}"] * 30)
    assert [found[i]["text"] for i in (20, 21, 22)] == ["", "", "A < b"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_wrapper_has_optional_repeated_and_slot_parts():
    one = wrappers.page_wrapper("<ul><li>a</li><li>b</li></ul><p>same</p>")
    two = wrappers.page_wrapper("<ul><li>c</li></ul><hr><p>same</p>")
    assert wrappers.expression(wrappers.align(one, two)) == "<ul>(<li>#</li>)+</ul>(<hr></hr>)?<p>same</p>"
    assert html.unescape("&lt;") == "<"


def articles(spark, pages, url="http://a.org/{}"):
    """Extracted texts of pages of one host, in order."""
    rows = [(i, url.format(i), h) for i, h in enumerate(pages)]
    found = wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_article_text_beside_the_largest_block_is_kept(spark):
    plain = [page(f"<h1>Head {i}</h1><div class=entry><p>{'long %d ' % i * 30}</p></div><div class=more>End {i}</div>")
             for i in range(6)]
    assert articles(spark, plain) == [f"Head {i} {'long %d ' % i * 30}End {i}" for i in range(6)]
    marked = [page(f"<main><h1>Head {i}</h1><article class=one>First {i}</article></main><article class=two>Second {i}"
                   "</article>") for i in range(6)]
    assert articles(spark, marked) == [f"Head {i} First {i} Second {i}" for i in range(6)]


def test_the_host_and_not_a_word_list_tells_what_is_template(spark):
    body = ("<div class=werbung>Jetzt kaufen</div><h2 id=related-work>Work {0}</h2>"
            "<section id=search-algorithms><p>Search {0}</p></section>")
    for form in (body, f"<article>{body}</article>"):
        assert articles(spark, [page(form.format(i)) for i in range(6)]) == [f"Work {i} Search {i}" for i in range(6)]
    # Pages that are all copies of one have no slots.
    assert articles(spark, [page("<article>Same</article>")] * 6) == ["Same"] * 6


def test_ids_of_single_pages_stay_out_of_the_wrapper(spark):
    own = ["".join(chr(97 + int(d)) for d in f"{i:03}") for i in range(150)]
    pages = [page(f"<div id={x}><p>Fixed line</p><h2 id=about-{x}>About {x}</h2></div>") for x in own]
    assert articles(spark, pages) == [f"About {x}" for x in own]
    merged = wrappers.page_wrapper(pages[0])
    for other in pages[1:]:
        merged = wrappers.align(merged, wrappers.page_wrapper(other))
    assert wrappers.expression(merged) == "<html><body><div><p>Fixed line</p><h2>#</h2></div></body></html>"
    rows = spark.createDataFrame([(f"http://a.org/{i}", h) for i, h in enumerate(pages)], "url string, html string")
    (host,) = wrappers.infer_templates(rows).collect()
    assert host["pages"] == 150 and len(host["fixed"].split()) == 1


def test_copies_under_one_url_are_no_template(spark):
    pages = [page(f"<article><h1>Title</h1><p>Body</p><p>Seen on day {i}</p></article>") for i in range(6)]
    assert articles(spark, pages, "http://a.org/same") == [f"Title Body Seen on day {i}" for i in range(6)]


@pytest.mark.parametrize("pages", [2, 6])
def test_rules_hold_for_hosts_of_every_size(spark, pages):
    made = [page(f"<article><header><h1>Head {i}</h1></header><h2>Introduction</h2><p>Text {i}</p><div class=comments><p>"
                 f"Comment {i}</p></div></article>", "<header>Site name</header>") for i in range(pages)]
    assert articles(spark, made) == [f"Head {i} Introduction Text {i}" for i in range(pages)]
    plain = [page(f"<div class=entry-header><h1 class=menu>Head {i}</h1></div><div class=ad>Buy {i}</div><p>Text {i}</p>",
                  "<header>Site name</header>") for i in range(pages)]
    assert articles(spark, plain) == [f"Head {i} Text {i}" for i in range(pages)]


def test_deep_and_broken_pages_are_read_in_full(spark):
    deep = "<div>" * 100_000 + "deep" + "</b>" * 1000 + "</div>" * 50_000 + " end"
    broken = "start " + "<a " * 350_000
    quotes = "<p title='>'>one</p>" + "<a b=\"x>two</a>" + "<a title='>' c=it's>three</a>" * 3
    found = articles(spark, [deep, deep + "x", broken, quotes, None])
    assert found[:2] == ["deep end", "deep endx"] and found[2] == " ".join(broken.split())
    assert found[3].startswith("one") and found[3].endswith("three") and found[4] == ""
    assert spark.createDataFrame([], "page_id long, url string, html string, fixed string").transform(
        wrappers.extract_articles).collect() == []
