"""Find benchmark passages in training texts, word substitutions included.

Both sides are cut into words. Fixed masks lay several spans over every position and hash only
the words under their ones (spaced seeds), so a replaced word under a zero leaves the hash equal.
Equal hashes of a benchmark item and a document give an alignment; along it, words that agree
score +1 and words that differ -2, and the best stretch decides. All of it is DataFrame
expressions: positions are exploded, hashed and looked up in one pass over the documents, and
only hits move on.

Short items would also be found by chance if words of theirs could be replaced. They are hashed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

# Word positions hashed together; the gaps may hold any word. The masks differ so that no
# regular pattern of substitutions escapes all of them: in items of 9 to 20 words, every choice of up
# to a fifth of the words can be replaced.
MASKS = ((0, 1, 2, 4, 7), (0, 3, 4, 6, 7), (0, 1, 4, 5, 8), (0, 2, 3, 4, 5), (0, 1, 2, 3, 6))

MISMATCH = -2
MIN_SCORE = 10
MIN_WORDS = 9
MAX_BROADCAST_SEEDS = 1_000_000


# Scripts written without spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits; in scripts without spaces, each character with its marks."""
    plain = F.octet_length(text) == F.length(text)  # ASCII only
    spaced = F.when(plain, F.lower(text)).otherwise(F.regexp_replace(F.lower(text), UNSPACED, " $1 "))
    return F.filter(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _seeds(words: str, at: str) -> Column:
    """One hash per mask for the position, the mask's number hashed along; NULL where a mask passes the end."""
    return F.array(*(F.when(F.col(at) + mask[-1] < F.size(words), F.xxhash64(
        F.lit(i), *(F.get(F.col(words), F.col(at) + k) for k in mask))) for i, mask in enumerate(MASKS)))


def _positions(frame: DataFrame, words: str, at: str) -> DataFrame:
    """``frame`` once per word position."""
    return frame.where(F.size(words) > 0).withColumn(at, F.explode(F.sequence(F.lit(0), F.size(words) - 1)))


def _best_stretch(item: Column, found: Column) -> Column:
    """Highest score of a stretch where the item's and the document's aligned words agree."""
    scores = F.zip_with(item, found, lambda a, b: F.when(a == b, 1).otherwise(MISMATCH))
    run = F.aggregate(scores, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), lambda s, x: F.struct(
        F.greatest(s["now"] + x, F.lit(0)).alias("now"), F.greatest(s["now"] + x, s["best"]).alias("best")))
    return run["best"]


def _agreeing(item: Column, found: Column) -> Column:
    """How many of the item's and the document's aligned words agree."""
    return F.size(F.filter(F.zip_with(item, found, lambda a, b: a == b), lambda same: same))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE,
                       min_words: int = MIN_WORDS, max_broadcast: int = MAX_BROADCAST_SEEDS) -> DataFrame:
    """(doc_id, item_id, start_word, score, item_words) for every document (doc_id, text) that holds a
    passage of a benchmark item (item_id, text), with the best place of each item.

    A passage counts from ``min_score`` on, or if four fifths of the item's words agree. Of items with fewer
    than ``min_words`` words all must agree; the fewer there are (``item_words``), the likelier is a match by
    chance. Rows with a NULL or empty text hold and match nothing; repeated documents or items give one row per pair of
    ids. Empty tables give no rows. Other columns are ignored.

    The benchmark's hashes are counted first and broadcast up to ``max_broadcast`` of them; a larger
    benchmark is joined by shuffling hashes.
    """
    items = (benchmark.select("item_id", words_of(F.col("text").cast("string")).alias("item_words"))
             .where(F.size("item_words") > 0).distinct())
    facts = [F.size("item_words").alias("n_words"), F.array_join("item_words", " ").alias("item")]
    whole = items.where(F.size("item_words") < min_words).select(
        "item_id", F.lit(0).alias("item_at"), *facts, F.xxhash64(F.lit(-1), "item_words").alias("seed"))
    short = sorted(row["n_words"] for row in whole.select("n_words").distinct().collect())  # fewer than min_words
    seeds = (_positions(items.where(F.size("item_words") >= min_words), "item_words", "item_at")
             .where(F.col("item_at") <= F.size("item_words") - MIN_SPAN)
             .select("item_id", "item_at", *facts, F.explode(_seeds("item_words", "item_at")).alias("seed"))).unionByName(whole)
    small = seeds.limit(max_broadcast + 1).count() <= max_broadcast
    texts = documents.select("doc_id", words_of(F.col("text").cast("string")).alias("words"))
    runs = F.array(*(F.when(F.col("at") + n <= F.size("words"), F.xxhash64(F.lit(-1), F.slice("words", F.col("at") + 1, n))) for n in short))
    hashes = F.concat(_seeds("words", "at"), runs) if short else _seeds("words", "at")
    spots = (_positions(texts, "words", "at").where(F.col("at") <= F.size("words") - min([MIN_SPAN, *short]))
             .select("doc_id", "words", "at", F.explode(hashes).alias("seed")))
    hits = spots.join(F.broadcast(seeds) if small else seeds, "seed")
    # The hits of one alignment become one row before anything leaves the scan's stage. Scores are
    # filtered only after the last grouping: an earlier filter would be moved into the join and
    # score every position.
    start = F.col("at") - F.col("item_at")
    aligned = hits.select("doc_id", "item_id", "item", "n_words", start.alias("start_word"), F.array_join(F.slice(
        "words", 1 + F.greatest(start, F.lit(0)), F.col("n_words") + F.least(start, F.lit(0))), " ").alias("found")).distinct()
    item = F.split("item", " ")
    sides = F.slice(item, 1 + F.greatest(-F.col("start_word"), F.lit(0)), F.col("n_words")), F.split("found", " ")
    score = _best_stretch(*sides)
    agreeing = _agreeing(*sides)
    counts = F.when(F.col("n_words") < min_words, agreeing == F.col("n_words")).otherwise(
        (score >= min_score) | (5 * agreeing >= 4 * F.col("n_words")))
    best = F.max(F.struct(counts.alias("counts"), score.alias("score"), (-F.col("start_word")).alias("first"), "n_words")).alias("b")
    return (aligned.groupBy("doc_id", "item_id").agg(best)
            .where("b.counts")
            .select("doc_id", "item_id", (-F.col("b.first")).alias("start_word"), "b.score",
                    F.col("b.n_words").alias("item_words")))


MIN_SPAN = 1 + min(map(max, MASKS))


def benchmark_overlaps_at(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
