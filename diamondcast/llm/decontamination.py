"""Find passages of a benchmark inside documents.

For every item, windows of the item's size are compared with it wherever the
document shares a word shingle with the item; elsewhere the similarity is 0.
Each window gets a 64-bit SimHash of its shingles, weighted by their counts.
Windows and items meet in a multi-index on blocks of the fingerprint, which
finds every pair within the Hamming radius, and the weighted Jaccard similarity
of the shingles then decides.

Only DataFrame operations run. Documents are read twice: once for the places
that share a shingle, once for the windows of the few documents that have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondcast.session import new_work_dir

WORDS = 5
SIMILARITY = 0.8
# Blocks of the 64-bit fingerprint: all pairs that differ in fewer bits than there are blocks share one.
BLOCKS = 16
# Item shingles that are sent to every task; beyond it the join shuffles.
BROADCAST_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case words between white space; null has none."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[\x09-\x0D ]+", " ")), " ")


def _shingles(words: str, width: int) -> Column:
    """Hash of every run of ``width`` words in an array column; none if it is shorter."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))


def _fingerprint(weight: str = "weight", shingle: str = "shingle") -> Column:
    """SimHash blocks: array of (block, value) over grouped rows of weighted shingles."""
    bits = [F.sum(F.col(weight) * (F.getbit(shingle, F.lit(b)) * 2 - 1)) > 0 for b in range(64)]
    size = 64 // BLOCKS
    return F.array(*[
        sum((bits[size * k + b].cast("int") * (1 << b) for b in range(size)), F.lit(k << size)) for k in range(BLOCKS)
    ])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold an item: (doc_id, item_id, similarity, first_word, n_words).

    One row for each document and item, for its most similar window; first_word
    counts words from 0. Items with fewer than five words are one shingle. Null
    and empty texts, and items without words, match nothing; repeated rows count
    once. Case and the kind of white space make no difference.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "decontamination")
    cut = items.select(F.col(item_col).alias("item_id"), _words(item_text).alias("words")).where(
        "size(words) > 1 OR words[0] != ''").distinct()
    sized = cut.select("item_id", "words", F.size("words").alias("n_words"),
                       F.least(F.size("words"), F.lit(WORDS)).alias("width"))
    widths = sorted(r[0] for r in sized.select("width").distinct().collect())  # 1 to WORDS at most
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    if not widths:
        widths = [WORDS]

    def item_rows(width: int) -> DataFrame:
        return sized.where(F.col("width") == width).select(
            "item_id", "n_words", "width", F.posexplode(_shingles("words", width)).alias("pos", "shingle"))

    known = item_rows(widths[0])
    for width in widths[1:]:
        known = known.union(item_rows(width))
    known = _stored(known, f"{path}/items")
    sent = F.broadcast(known) if known.count() <= BROADCAST_SHINGLES else known

    # Windows that line an item up with a shingle it shares with the document.
    windows = None
    for width in widths:
        places = texts.select("doc_id", _words("text").alias("words")).select(
            "doc_id", F.posexplode(_shingles("words", width)).alias("at", "shingle"))
        found = places.join(sent.where(F.col("width") == width), "shingle").select(
            "doc_id", "item_id", "n_words", "width", F.greatest(F.col("at") - F.col("pos"), F.lit(0)).alias("first"))
        windows = found if windows is None else windows.union(found)
    windows = _stored(windows.distinct(), f"{path}/windows")

    held = texts.join(windows.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    parts = None
    for width in widths:
        cells = held.select("doc_id", _words("text").alias("words")).select(
            "doc_id", _shingles("words", width).alias("shingles"))
        part = windows.where(F.col("width") == width).join(cells, "doc_id").select(
            "doc_id", "item_id", "n_words", "first",
            F.explode(F.slice("shingles", F.col("first") + 1, F.col("n_words") - (width - 1))).alias("shingle"))
        parts = part if parts is None else parts.union(part)
    window = ["doc_id", "item_id", "n_words", "first"]
    weighted = _stored(parts.groupBy(*window, "shingle").agg(F.count("*").alias("weight")), f"{path}/shingles")

    item_weights = known.groupBy("item_id", "shingle").agg(F.count("*").alias("item_weight"))
    item_blocks = item_weights.groupBy("item_id").agg(
        F.sum("item_weight").alias("item_total"), _fingerprint("item_weight").alias("blocks"))
    near = weighted.groupBy(*window).agg(_fingerprint().alias("blocks")).select(
        *window, F.explode("blocks").alias("block")).join(
        item_blocks.select("item_id", "item_total", F.explode("blocks").alias("block")), ["item_id", "block"],
    ).select(*window, "item_total").distinct()

    shared = F.sum(F.least("weight", F.coalesce("item_weight", F.lit(0))))
    verified = weighted.join(near, window).join(item_weights, ["item_id", "shingle"], "left").groupBy(*window).agg(
        (shared / (F.sum("weight") + F.max("item_total") - shared)).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("first")).alias("before"), "n_words")).alias("best")
    return verified.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("first_word"), "best.n_words")
