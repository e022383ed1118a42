"""Clean or not: two classifiers that see different sides of a document and teach each other.

One view is the text's words, the other the document's metadata and layout (source, language, length,
and how much of it is upper case, punctuation, digits and line breaks). Both are logistic regressions,
first on labelled documents only. In every round Spark scores all documents that have no label. Each
view's pupils are drawn from those the other view is sure of, evenly over clean and bad ones and over
sources, and both views learn again. In the end labelled documents that neither view learned from
weigh and calibrate the two scores.

Every document is scored in every round; only learning is bounded. It takes up to ``MAX_LABELLED``
labelled documents and ``MAX_TAUGHT`` others for each view, with up to ``MAX_FEATURES`` distinct words
together, and is done by one task: that is seconds of work, which hundreds of small jobs would
only stretch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.ragged import offsets_of
from orderlake.llm.shingles import word_hashes
from orderlake.llm.terms import LETTERS, slices, text_bytes
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

MAX_LABELLED = 12_000
MAX_TAUGHT = 4_000
MAX_FEATURES = 10_000_000
ROUNDS = 2
SURE = 0.98
CLEAN_FROM = 0.5
SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
LEAST_APART = 10  # labelled documents of each kind that calibration needs

VIEWS = ("words", "page")
WIDTHS = {"words": 1 << 17, "page": 1 << 12}
PENALTY = {"words": 20.0, "page": 2.0}  # divided by the number of documents, so that few of them make no view sure
MOST_STEPS = 60
REMEMBERED = 8

WORDS = LETTERS.copy()
WORDS[0x30:0x3A] = np.arange(0x30, 0x3A)  # digits count as letters here


@dataclass
class Features:
    """Sparse feature vectors, one after another: those of row i start at ``offsets[i]``."""

    offsets: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def blocks(self) -> Iterator[tuple[slice, Features]]:
        """The vectors, a thousand at a time, without a copy."""
        for start in range(0, len(self.offsets) - 1, 1000):
            offsets = self.offsets[start: start + 1001]
            own = slice(offsets[0], offsets[-1])
            yield slice(start, start + len(offsets) - 1), Features(offsets - offsets[0], self.places[own], self.values[own])

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """Log-odds of each row; the last weight is that of every row."""
        owner = np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets))
        return np.bincount(owner, weights[self.places] * self.values, len(self.offsets) - 1) + weights[-1]


def word_features(raw: np.ndarray, at: np.ndarray) -> Features:
    """The distinct words of each text, hashed."""
    plain = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(WORDS[raw]))
    words, bounds = word_hashes(plain)
    width = WIDTHS["words"]
    owner = np.repeat(np.arange(len(at) - 1), np.diff(bounds))
    cells = np.unique(owner * width + (words % np.uint64(width)).astype(np.int64))
    return Features(np.searchsorted(cells, np.arange(len(at)) * width), (cells % width).astype(np.int32), np.ones(len(cells), np.float32))


def page_features(raw: np.ndarray, at: np.ndarray, names: list[pa.Array]) -> Features:
    """Each document's names (source, language) and layout; a NULL name is a name of its own."""

    def count(found: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(found)])
        return upto[at[1:]] - upto[at[:-1]]

    length = np.diff(at)
    upper, digits = (count((raw >= a) & (raw <= b)) for a, b in ((0x41, 0x5A), (0x30, 0x39)))
    marks = count((WORDS[raw] == 0x20) & (raw > 0x20) & ~np.isin(raw, np.frombuffer(b".,;:'", np.uint8)))
    lines = count(raw == 0x0A) + 1
    measured = [np.log1p(length) / 10, np.log1p(length / lines) / 10, *(10 * x / np.maximum(length, 1) for x in (upper, marks, digits))]
    places, room = [np.full(len(length), i) for i in range(len(measured))], WIDTHS["page"] - len(measured)
    for i, column in enumerate(names):
        coded = column.cast(pa.string()).dictionary_encode(null_encoding="encode")
        known = np.array([len(measured) + zlib.crc32(f"{i}:{name}".encode()) % room for name in coded.dictionary.to_pylist()] or [0])
        places.append(known[coded.indices.to_numpy()])
    values = np.stack([*measured, *(np.ones(len(length)) for _ in names)], axis=1)
    return Features(np.arange(len(at)) * len(places), np.stack(places, axis=1).ravel().astype(np.int32), values.ravel().astype(np.float32))


def views_of(batch: pa.RecordBatch) -> dict[str, Features]:
    """Both views of the batch's documents. NULL texts count as empty; ``source`` and ``lang`` may be absent."""
    raw, at = text_bytes(batch.column("text").cast(pa.string()))
    names = [batch.column(c) if c in batch.schema.names else pa.nulls(batch.num_rows, pa.string()) for c in ("source", "lang")]
    return {"words": word_features(raw, at), "page": page_features(raw, at, names)}


def telling(features: Features, clean: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """For each feature how much more often clean documents have it than bad ones, as a logarithm. Only
    documents in ``counts`` are looked at."""
    rates = []
    for kind in (clean & counts, ~clean & counts):
        held = np.ones(width + 1)
        for rows, part in features.blocks():
            held += np.bincount(part.places, np.repeat(kind[rows], np.diff(part.offsets)), width + 1)
        rates.append(held / (kind.sum() + 2))
    ratio = np.log(rates[0] / rates[1])
    ratio[-1] = 1
    return ratio


def fit(features: Features, clean: np.ndarray, counts: np.ndarray, view: str, usual: float) -> np.ndarray:
    """Logistic regression on the documents in ``counts``, minimised by L-BFGS, with documents weighed so
    that the share ``usual`` of them is clean. Words are first scaled by how telling they are, so that a
    few rare ones can outweigh many that say nothing."""
    scale = telling(features, clean, counts, WIDTHS[view]) if view == "words" else np.ones(WIDTHS[view] + 1)
    sign = np.where(clean, 1.0, -1.0)
    weight = np.where(clean, usual / max((clean & counts).sum(), 1), (1 - usual) / max((~clean & counts).sum(), 1)) * counts
    penalty = np.full(len(scale), PENALTY[view] / counts.sum())
    penalty[-1] = 0

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, slope = penalty @ weights ** 2 / 2, np.zeros(len(weights))
        for rows, part in features.blocks():
            margin = sign[rows] * part.odds(weights * scale)
            error = -sign[rows] * weight[rows] / (1 + np.exp(np.clip(margin, -500, 500)))
            value += weight[rows] @ np.logaddexp(0, -margin)
            slope += np.bincount(part.places, np.repeat(error, np.diff(part.offsets)) * part.values, len(weights))
            slope[-1] += error.sum()
        return value, slope * scale + penalty * weights

    weights = np.zeros(len(scale))
    value, slope = loss(weights)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MOST_STEPS):
        way, parts = -slope, []
        for moved, bent in reversed(past):
            parts.append(moved @ way / (moved @ bent))
            way = way - parts[-1] * bent
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(np.linalg.norm(slope), 1e-12))
        for (moved, bent), part in zip(past, reversed(parts)):
            way = way + moved * (part - bent @ way / (moved @ bent))
        step = 1.0
        while (tried := loss(weights + step * way))[0] > value + 1e-4 * step * (slope @ way) and step > 1e-9:
            step /= 2
        if tried[0] >= value:
            break
        if (step * way) @ (tried[1] - slope) > 1e-14:
            past = [*past[1 - REMEMBERED:], (step * way, tried[1] - slope)]
        weights, gained, (value, slope) = weights + step * way, value - tried[0], tried
        if gained < 1e-7 * value:
            break
    return weights * scale


def calibrated(odds: np.ndarray, clean: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weights of the views' log-odds, and a start, that fit labelled documents best (Newton's method).
    A weight is never negative, since a view that misleads here should rather be left out."""
    inputs = np.hstack([np.clip(odds, -30, 30), np.ones((len(odds), 1))])
    weights, penalty = np.array([0.5, 0.5, 0.0]), np.diag([1e-1, 1e-1, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (share * (p - clean)) + penalty @ (weights - [0.5, 0.5, 0.0])
        weights = weights - np.linalg.solve((inputs * (share * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ inputs + penalty, slope)
        weights[:2] = np.clip(weights[:2], 0, 10)
    return weights


LESSON = pa.schema([("doc_id", pa.int64()), ("clean", pa.bool_()), ("pupil", pa.string()), ("share", pa.float64()),
                    *((f"{view}_{part}", pa.binary()) for view in VIEWS for part in ("places", "values"))])


def _lessons(documents: DataFrame, taught: DataFrame) -> DataFrame:
    """The features of the documents that ``taught`` (taught_id, clean, pupil, share) names."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            parts = []
            for features in views_of(batch).values():
                bounds = features.offsets.tolist()
                parts += [pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()) for x in (features.places, features.values)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).cast(LESSON.field(c).type) for c in ("doc_id", "clean", "pupil", "share")), *parts],
                                             schema=LESSON)

    # As many ids as learning is bounded to.
    chosen = documents.join(F.broadcast(taught), F.col("doc_id") == F.col("taught_id")).drop("taught_id")
    return chosen.mapInArrow(describe, "doc_id long, clean boolean, pupil string, share double, " + ", ".join(
        f"{name} binary" for name in LESSON.names[4:]))


def _numbers(column: pa.BinaryArray, kind: type) -> np.ndarray:
    """The numbers that the values of the column hold, one after another, without a copy."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]].view(kind)


def _gathered(batches: Iterator[pa.RecordBatch], max_features: int) -> pa.Table:
    """The lessons in an order of their own, as many as hold ``max_features`` words, one at least."""
    kept, size = [], 0
    for batch in batches:
        upto = size + np.cumsum(pc.binary_length(batch.column("words_places")).to_numpy() // 4)
        kept.append(batch.slice(0, max(int(np.searchsorted(upto, max_features, side="right")), 1 - len(kept))))
        size = int(upto[-1]) if len(upto) else size
    rows = pa.Table.from_batches(kept)
    return rows.take(np.argsort([zlib.crc32(str(x).encode()) for x in rows.column("doc_id").to_pylist()], kind="stable"))


def _learned(lessons: DataFrame, max_features: int) -> dict[str, np.ndarray]:
    """Both views' weights and those that join them, from one task over the bounded lessons."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _gathered(batches, max_features)
        views = {}
        for view in VIEWS:
            places, values = (rows.column(f"{view}_{part}").combine_chunks() for part in ("places", "values"))
            views[view] = Features(offsets_of(pc.binary_length(places).to_numpy() // 4), _numbers(places, np.int32), _numbers(values, np.float32))
        clean, pupil, share = rows.column("clean").to_numpy(), np.array(rows.column("pupil").to_pylist()), rows.column("share").to_numpy()
        apart = np.zeros(len(clean), bool)
        for kind in (True, False):  # every fifth labelled document of a kind
            apart[np.flatnonzero((pupil == "both") & (clean == kind))[::5]] = True
        if min((apart & clean).sum(), (apart & ~clean).sum()) < LEAST_APART:
            apart[:] = False
        labelled = pupil == "both"
        usual = share[labelled & clean].sum() / share[labelled].sum()
        weights = {}
        for view, features in views.items():
            weights[view] = fit(features, clean, ~apart & np.isin(pupil, ["both", view]), view, usual)
        joint = np.array([0.5, 0.5, 0.0])
        if apart.any():
            odds = np.stack([np.concatenate([part.odds(weights[view]) for _, part in views[view].blocks()])[apart] for view in VIEWS], axis=1)
            joint = calibrated(odds, clean[apart], share[apart])
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (*weights.values(), joint)], [*VIEWS, "joint"])

    row = lessons.coalesce(1).mapInArrow(learn, "words binary, page binary, joint binary").first()
    return {name: np.frombuffer(row[name]) for name in row.asDict()}


class QualityModel:
    """Both views' weights and those that join them."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def _mapped(self, documents: DataFrame, kept: list[str], added: list[str], make) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(self.weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, SLICE_BYTES):
                odds = {view: features.odds(shared.value[view]) for view, features in views_of(batch).items()}
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(x, pa.float64()) for x in make(odds, shared.value))],
                                                 [*kept, *added])

        schema = T.StructType([*(documents.schema[c] for c in kept), *(T.StructField(name, T.DoubleType()) for name in added)])
        return documents.mapInArrow(run, schema)

    def odds(self, documents: DataFrame) -> DataFrame:
        """doc_id and source of ``documents`` with each view's log-odds of being clean."""
        return self._mapped(documents, ["doc_id", "source"], list(VIEWS), lambda odds, _: odds.values())

    def score(self, documents: DataFrame, score: str = "clean_score") -> DataFrame:
        """``documents`` with the probability of being clean as column ``score``."""

        def joined(odds: dict[str, np.ndarray], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
            together = sum(np.clip(odds[view], -30, 30) * weight for view, weight in zip(VIEWS, weights["joint"])) + weights["joint"][2]
            return [1 / (1 + np.exp(-np.clip(together, -500, 500)))]

        documents = documents.drop(score)
        return self._mapped(documents, documents.columns, [score], joined)


def _taught(scored: DataFrame, sure: float, most: int, turn: int) -> DataFrame:
    """Documents that one view is sure of, as lessons for the other: about ``most`` for each view, half of
    them clean, divided evenly among sources."""
    limit = float(np.log(sure / (1 - sure)))
    pupils = F.explode(F.array(F.struct(F.lit("words").alias("pupil"), F.col("page").alias("odds")),
                               F.struct(F.lit("page").alias("pupil"), F.col("words").alias("odds"))))
    kind = ["pupil", "clean", "source"]
    known = scored.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), pupils.alias("x")).where(F.abs("x.odds") > limit).select(
        "doc_id", "source", "x.pupil", (F.col("x.odds") > 0).alias("clean"))
    groups = known.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    sources = groups.groupBy("pupil", "clean").agg(F.count(F.lit(1)).alias("sources"))
    chances = groups.join(sources, ["pupil", "clean"]).select(*kind, (F.lit(most / 2) / F.col("sources") / F.col("n")).alias("chance"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
    return known.join(chances, kind).where(draw < F.col("chance")).select(
        F.col("doc_id").alias("taught_id"), "clean", "pupil", F.lit(1.0).alias("share"))


def train_quality(documents: DataFrame, labels: DataFrame, rounds: int = ROUNDS, sure: float = SURE, max_labelled: int = MAX_LABELLED,
                  max_taught: int = MAX_TAUGHT, max_features: int = MAX_FEATURES) -> QualityModel | None:
    """Learn from ``labels`` (doc_id, quality, toxic): clean means quality 1 and not toxic.

    Rows without a quality or a doc_id teach nothing, a NULL toxic counts as not toxic, and of several
    labels for a document the worst holds. Up to ``max_labelled`` labelled documents are drawn, half of
    them of each kind as far as there are as many. With fewer than 50 of either kind both views weigh
    the same and nothing is calibrated. Returns None if the labelled documents are not of both kinds.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "quality")
    plain = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             *(F.col(c).cast("string") if c in documents.columns else F.lit(None).cast("string").alias(c) for c in ("source", "lang")))
    clean = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)
    marks = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy(
        F.col("doc_id").cast("long").alias("taught_id")).agg(F.min(clean).alias("clean"))
    marks = marks.join(plain.select("doc_id"), F.col("taught_id") == F.col("doc_id"), "left_semi")
    counts = {r["clean"]: r["count"] for r in marks.groupBy("clean").count().collect()}
    if len(counts) < 2:
        return None
    fewer = min(counts.values())
    most = max(max_labelled // 2, max_labelled - fewer)
    chance = {kind: min(1.0, (most if n > fewer else max_labelled // 2) / n) for kind, n in counts.items()}
    chances = F.when(F.col("clean"), chance[True]).otherwise(chance[False])
    draw = F.pmod(F.xxhash64("taught_id"), F.lit(1 << 30)) / float(1 << 30)
    marks.where(draw < chances).select("taught_id", "clean", F.lit("both").alias("pupil"), (1 / chances).alias("share")).write.parquet(
        f"{folder}/labelled")
    taught = spark.read.parquet(f"{folder}/labelled")

    def learned(name: str, lessons: DataFrame) -> QualityModel:
        _lessons(plain, lessons).write.parquet(f"{folder}/{name}")  # described by many tasks, learned by one
        return QualityModel(_learned(spark.read.parquet(f"{folder}/{name}"), max_features))

    model = learned("lessons", taught)
    for turn in range(rounds):
        model.odds(plain).join(marks, F.col("doc_id") == F.col("taught_id"), "left_anti").write.parquet(f"{folder}/scored-{turn}")
        _taught(spark.read.parquet(f"{folder}/scored-{turn}"), sure, max_taught, turn).write.parquet(f"{folder}/taught-{turn}")
        model = learned(f"lessons-{turn}", taught.unionByName(spark.read.parquet(f"{folder}/taught-{turn}")))
    return model


@contextmanager
def small_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """While this holds, Spark hands about ``size`` bytes at once to Python. By default it collects 10,000
    rows, which for long texts takes much memory on both sides."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small_batch_session(spark: SparkSession, size: int = BATCH_BYTES) -> SparkSession:
    """A session with the settings of ``spark`` whose frames reach Python in batches of about ``size`` bytes,
    whenever they are run. ``small_batches`` holds only for what runs inside it."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
    return own


def document_quality(documents: DataFrame, labels: DataFrame, clean_from: float = CLEAN_FROM,
                     score: str = "clean_score", clean: str = "clean") -> DataFrame:
    """``documents`` with the columns ``score`` and ``clean`` (a score from ``clean_from`` on), which replace
    columns of these names.

    Without labelled documents of both kinds nothing can be told apart: every document then counts as
    clean, with a NULL score. Other columns and repeated rows pass unchanged.
    """
    with small_batches(documents.sparkSession):
        model = train_quality(documents, labels)
    scored = model.score(documents, score) if model else documents.withColumn(score, F.lit(None).cast("double"))
    return scored.withColumn(clean, F.coalesce(F.col(score) >= clean_from, F.lit(True)))


def document_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole documents table, learned from the labels table."""
    scored = document_quality(read_table(spark, root, "documents").select("doc_id", "text", "source", "lang"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "clean_score", "clean")
