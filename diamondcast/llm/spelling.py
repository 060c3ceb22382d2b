"""Group the spelling variants of words, found with pivotal grams.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. A word's bigrams are put in order from rare to common. Its prefix is as many
of the rarest as one edit can touch, and one more. Two of these that don't overlap
are its pivots, chosen by dynamic programming so that few words lie behind them.

One edit can't touch both pivots. So of two near words, the one whose prefix ends
at the rarer bigram has a pivot that stands in the other's prefix, at most one place
off. The edit lies before it or behind it, and the text on the other side is the
same in both words. All words' pivots are joined with all words' prefixes by bigram,
place, length and the text on one side, and what meets is compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import xor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.session import new_work_dir

GRAM = 2
# Bigrams in a prefix, not counting further places of the last one, and pivots among them.
PREFIX = GRAM + 1
PIVOTS = 2
MIN_LETTERS = 5
MIN_COUNT = 3
# A form is so many times as frequent as its variant.
FORM_TIMES = 2
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000
NEAR_PAIR = "struct<word:string,n:bigint,near:string,near_n:bigint>"


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """Occurrences of every word over all texts: (word, n).

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with only
    A-Z lower-cased. Tasks add up their own texts before anything is shuffled.
    """

    def count(batches):
        runs = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")
        held: Counter[str] = Counter()

        def rows():
            return pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                # Lower-casing bytes changes A-Z only.
                lower = (text.as_py() or "").encode().lower().decode()
                held.update(map(re.Match.group, runs.finditer(lower)))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(prefix: list[tuple[int, int]], weight: list[int], count: int = PIVOTS) -> list[tuple[int, int]]:
    """The ``count`` grams of a prefix that don't overlap and have the least weight in all.

    ``prefix`` has (gram, place) by place. best[i][k] is the lightest choice of k
    grams among the first i.
    """
    best: list[list] = [[(0, [])] + [None] * count]
    for i, (gram, place) in enumerate(prefix):
        free = next(j for j in range(i + 1) if j == i or prefix[j][1] > place - GRAM)
        row = list(best[i])
        for k in range(1, count + 1):
            if before := best[free][k - 1]:
                taken = (before[0] + weight[gram], [*before[1], (gram, place)])
                row[k] = min(filter(None, (row[k], taken)))
        best.append(row)
    return best[-1][count][1]


def _signatures(words: DataFrame) -> DataFrame:
    """(word, n, length, odd, last, prefix, pivots); grams are numbered from rare to common.

    ``odd`` has a bit set for every letter that the word holds an odd number of times; letters share 63 bits.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - (GRAM - 1)), lambda i: F.substring("word", i, F.lit(GRAM)))).alias("gram"))
    # At most the square of the 90 letters.
    ranked = sorted((r["count"], r["gram"]) for r in grams.groupBy("gram").count().collect())
    number = {gram: i for i, (_, gram) in enumerate(ranked)}
    weight = [n for n, _ in ranked]

    def describe(batches):
        for batch in batches:
            last, odd, prefixes, chosen = [], [], [], []
            for word in batch.column(0).to_pylist():
                all_grams = [(number[word[i : i + GRAM]], i) for i in range(len(word) - GRAM + 1)]
                odd.append(reduce(xor, [1 << ord(c) % 63 for c in word]))
                last.append(sorted(all_grams)[PREFIX - 1][0])
                prefixes.append([g for g in all_grams if g[0] <= last[-1]])
                chosen.append(pivots(prefixes[-1], weight))
            kind = pa.list_(pa.struct({"gram": pa.int32(), "place": pa.int32()}))

            def column(lists, kind=kind):
                return pa.array([[{"gram": g, "place": p} for g, p in x] for x in lists], kind)

            yield pa.record_batch({"word": batch.column(0), "n": batch.column(1), "odd": pa.array(odd, pa.int64()),
                                   "last": pa.array(last, pa.int32()), "prefix": column(prefixes),
                                   "pivots": column(chosen)})

    kind = "array<struct<gram:int,place:int>>"
    return words.select("word", "n").mapInArrow(
        describe, f"word string, n long, odd long, last int, prefix {kind}, pivots {kind}").withColumn(
        "length", F.length("word"))


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of near words: (word, n, near, near_n), for distinct words of five letters or more."""
    path = new_work_dir(words.sparkSession, "near-words")
    _signatures(words).write.parquet(path)
    signed = words.sparkSession.read.parquet(path)
    up_to = F.substring("word", F.lit(1), F.col("place") + GRAM)
    from_on = F.substring("word", F.col("place") + 1, F.col("length"))

    def keys(*longer: int):
        """Keys of the text on either side of a gram, its own included, in words that are so much longer."""
        return F.explode(F.array(*[F.xxhash64(F.lit(side), text, F.col("length") + n)
                                   for n in longer for side, text in enumerate((up_to, from_on))])).alias("key")

    index = signed.select("word", "n", "odd", "last", "length", F.inline("prefix")).select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("odd").alias("near_odd"),
        F.col("last").alias("near_last"), keys(0))
    probes = signed.select("word", "n", "odd", "last", "length", F.inline("pivots")).select(
        "word", "n", "odd", "last", keys(-1, 0, 1))
    # One edit changes the counts of two letters at most, which is quicker to see than the edit itself.
    met = probes.join(index, "key").where(
        (F.col("last") <= F.col("near_last")) & (F.bit_count(F.col("odd").bitwiseXOR(F.col("near_odd"))) <= 2)
        & (F.col("word") != F.col("near"))
        & (F.levenshtein("word", "near", 1) == 1))
    # Both directions come from one row, so that words are joined and compared once.
    there, back = F.struct("word", "n", "near", "near_n"), F.struct("near", "near_n", "word", "n")
    return met.select(F.inline(F.array(there, back.cast(NEAR_PAIR)))).distinct()


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """The last word of every chain of forms: (word, root), for words that have a form.

    Each round doubles the steps taken. Frequencies double along a chain, so it is
    as short as their logarithm.
    """
    spark, level = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{path}/0")
    while True:
        now = spark.read.parquet(f"{path}/{level}")
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        level += 1
        now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(
            f"{path}/{level}")


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                   min_count: int = MIN_COUNT) -> DataFrame:
    """Every frequent word with the form it is a variant of: (word, form, root, n, n_near, form_n).

    Words have at least ``min_letters`` letters, five or more, and ``min_count``
    occurrences over all texts. The form is the most frequent near word, ties by code points, if it is
    at least twice as frequent; else null. Following forms from a word ends at its
    root. Null and empty texts have no words; an empty table gives an empty table.
    """
    if min_letters < MIN_LETTERS:
        raise ValueError(f"words of fewer than {MIN_LETTERS} letters have too few bigrams")
    spark = docs.sparkSession
    path = new_work_dir(spark, "spelling")
    count_words(docs, text_col, min_letters).where(F.col("n") >= min_count).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= FORM_TIMES * F.col("n")
    best.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = _roots(forms.where("form IS NOT NULL"), f"{path}/roots")
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
