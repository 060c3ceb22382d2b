"""Spelling variants, vector codes and token counts against plain versions, on rows that the tests make up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from diamondcast.llm import spelling, token_counts, vector_codes


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def plain_variants(texts):
    counts = Counter()
    for t in texts:
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 5)
    words = {w: n for w, n in counts.items() if n >= 3}
    found = {}
    for w, n in words.items():
        around = sorted((-words[x], x) for x in words if near(w, x))
        form = around[0][1] if around and -around[0][0] >= 2 * n else None
        found[w] = [form, w, n, len(around), words.get(form)]
    for w in found:
        while found[found[w][1]][0]:
            found[w][1] = found[found[w][1]][0]
    return {w: tuple(x) for w, x in found.items()}


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " 12 ", "Étésé ÉTéSé étésé " * 4, "banana bananana anana " * 9]
    # Few letters, so that words have many near ones and repeated bigrams.
    for _ in range(700):
        word = "".join(rng.choice("abné") for _ in range(rng.randint(4, 8)))
        texts.append(f"{word}, " * rng.choice([1, 2, 3, 5, 9, 20, 45, 100]))
    texts.append("Word " * 50_000 + "wordy-" * 7)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = spelling.group_variants(docs).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == plain_variants(texts)
    assert len(rows) == len({r["word"] for r in rows}) and any(r["root"] != (r["form"] or r["word"]) for r in rows)
    assert spelling.group_variants(docs.limit(0)).collect() == []


def test_words_are_joined_once_for_both_directions(spark, capsys):
    words = spark.createDataFrame([("abcde", 5), ("abcdé", 3), ("vwxyz", 4)], "word string, n long")
    pairs = spelling.near_words(words)
    pairs.explain()
    assert len(re.findall(r"\w+Join\b", capsys.readouterr().out)) == 1
    assert sorted(map(tuple, pairs.collect())) == [("abcde", 5, "abcdé", 3), ("abcdé", 3, "abcde", 5)]


def test_pivots_are_the_lightest_that_do_not_overlap():
    assert spelling.pivots([(0, 0), (1, 1), (2, 2)], [5, 1, 5]) == [(0, 0), (2, 2)]
    assert spelling.pivots([(0, 0), (1, 2), (2, 4)], [9, 1, 2]) == [(1, 2), (2, 4)]


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    kept = {i: [int(np.floor(4096 * float(c))) for c in v] for i, v, _ in rows
            if v and all(c is not None and np.isfinite(c) for c in v)}
    size = len(next(iter(kept.values()))) // parts
    out, books = {i: ["", 0] for i in kept}, []
    for p in range(parts):
        x = {i: v[p * size : (p + 1) * size] for i, v in kept.items()}
        book = [x[i] for i in sorted(x)[:entries]]

        def best(v, book=None):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

        for _ in range(rounds):
            own = {i: best(v, book)[1] for i, v in x.items()}
            for k in set(own.values()):
                members = [x[i] for i in x if own[i] == k]
                book[k] = [sum(c) // len(members) for c in zip(*members)]
        for i, v in x.items():
            distance, k = best(v, book)
            out[i] = [out[i][0] + f"{k:02x}", out[i][1] + distance]
        books += [str(c) for e in book for c in e]
    return out, hashlib.sha256(",".join(books).encode()).hexdigest()


@pytest.mark.parametrize("spread", [1.0, 0.0006])
def test_vector_codes_equal_full_comparison(spark, spread):
    rng = np.random.default_rng(3)
    # With the small spread, components are a few whole numbers, so ties and equal entries abound.
    rows = [(i, [float(c) for c in rng.normal(size=8) * spread], [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [1.0] * 7 + [None], 1), (903, [float("inf")] * 8, None),
             (904, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    given = [tuple(r) for r in table.collect()]
    want, digest = plain_codes(given, 4, 16, 6)
    found = vector_codes.compress(table, parts=4).collect()
    assert {r["vec_id"]: [r["code"], r["error"]] for r in found} == want
    totals = Counter()
    for i, _, label in given:
        totals[label] += want[i][1] if i in want else 0
    label = {i: x for i, _, x in given}
    assert all(r["label_error"] == totals[label[r["vec_id"]]] and r["codebooks_sha256"] == digest for r in found)


def test_vector_codes_of_few_or_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int, code string"
    assert vector_codes.compress(spark.createDataFrame([], kind)).collect() == []
    few = spark.createDataFrame([(1, [0.5] * 8, None, "x"), (1, [0.5] * 8, None, "x"), (2, [0.5] * 9, 3, "x")], kind)
    assert [(r["vec_id"], r["code"], r["error"]) for r in vector_codes.compress(few).collect()] == [(1, "00" * 8, 0)] * 2


def test_token_counts_equal_whole_encoding(spark):
    model = token_counts.read_model(os.environ["TOKENIZER_DIR"])
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = [None, "", " ", "  two  spaces ", "<s> </s> <unk>", "tab\tand\nline \n end", "▁ a▁ b", "漢字 仮名",
             "x" * 3000, "word " * 2000, "\x00 a", *["".join(rng.choices("ab  ▁\né.", k=400)) for _ in range(60)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    for chars in (5, 1 << 18):
        for r in token_counts.count_tokens(docs, model, 1000, part_chars=chars).collect():
            text = texts[r["doc_id"]] or ""
            n = len(encoder.encode(text))
            assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 1000)
    assert token_counts.count_tokens(docs.limit(0), model).collect() == []


def test_long_texts_are_cut_at_spaces_behind_words():
    assert list(token_counts.parts("ab cd  ef ", 1)) == ["ab", "cd", " ef "]
    assert list(token_counts.parts("abcdef", 1)) == ["abcdef"]
