"""Quality and toxicity of documents by co-training two views.

One classifier sees a document's words, the other its metadata: source, language, length and layout.
Each is trained on labelled documents. Then, for some rounds, each labels all unlabelled documents it
is confident about, and the other one learns from them. Labelled documents kept out of training
calibrate both, and the sum of their evidence scores every document.

Labelled documents are a bounded sample on Spark's driver. Unlabelled ones stay in the tasks: each
round is a pass over the table that counts, by feature, the documents labelled either way. The size of
these counts is fixed by the number of features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.llm.rows import text_mark
from drivelog.llm.textscan import letters_table, scan_words, slices, text_buffer
from drivelog.plans.staging import stage
from drivelog.session import ship_package

WORDS = 1 << 18
FACTS = 1 << 12
HEADS = (4, 6)
TABLE = letters_table()
#: Labelled documents the models are trained on at most. The sample is taken by a hash of the id.
MAX_LABELLED = 12_000
#: Evidence, as a change of the log-odds, from which a view labels a document for the other one.
CONFIDENT = 3.0
ROUNDS = 3
CLEAR = 4.0
#: Change of the log-odds from which a feature's counts among unlabelled documents matter. Smaller ones
#: mostly come along with other features, and would add up.
STRONG = 1.0

# Features of some documents: all their feature numbers, and where each document's begin.
Features = tuple[np.ndarray, np.ndarray]
# A view's weights by feature number, and its offset.
View = tuple[np.ndarray, float]


def word_features(column: pa.Array, used: np.ndarray | None = None) -> Features:
    """The distinct words of each text, and their first bytes, as hashed numbers; only ``used`` ones if given."""
    data, offsets = text_buffer(column)
    found = [np.zeros(0, np.int64)]
    for starts, _, hashes, heads in scan_words(data, offsets, TABLE, HEADS):
        owner = (np.searchsorted(starts, offsets), np.arange(len(starts)))
        for h in (hashes, *heads):
            ids = (h & np.uint64(WORDS - 1)).astype(np.int64)
            at = owner[1] if used is None else np.flatnonzero(used[ids])
            found.append((np.searchsorted(owner[0], at, "right") - 1) * WORDS + ids[at])
    pairs = np.unique(np.concatenate(found))
    return pairs % WORDS, np.searchsorted(pairs, np.arange(len(offsets)) * WORDS)


def fact_features(batch: pa.RecordBatch) -> Features:
    """Source, language, and in steps: length, line length, and shares of symbols and capitals."""
    data, offsets = text_buffer(batch.column("text"))
    sizes = np.diff(offsets)

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[offsets])

    letters = TABLE[data] != 0
    capitals = count((data >= 65) & (data <= 90))
    lines = count(data == 10) + 1
    symbols = count(~letters & (data != 32) & (data != 10))
    some = np.maximum(sizes, 1)
    steps = [np.log2(some).astype(int), np.log2(some / lines).astype(int).clip(0), np.minimum(40 * symbols // some, 19),
             np.minimum(20 * capitals // some, 19)]
    columns = [100 * i + s for i, s in enumerate(steps)]
    for name in ("source", "lang"):
        columns.append(np.array([500 + zlib.crc32(f"{name}={x}".encode()) % (FACTS - 500) for x in batch.column(name).to_pylist()], int))
    return np.stack(columns, 1).reshape(-1), np.arange(len(sizes) + 1) * len(columns)


def sums(features: Features, weights: np.ndarray) -> np.ndarray:
    ids, first = features
    return np.diff(np.concatenate([[0.0], np.cumsum(weights[ids], dtype=np.float64)])[first])


def pick(features: Features, rows: np.ndarray) -> Features:
    ids, first = features
    sizes = np.diff(first)[rows]
    ends = np.cumsum(sizes)
    at = np.repeat((first[:-1][rows] - (ends - sizes)).astype(np.int32), sizes)
    at += np.arange(len(at), dtype=np.int32)
    return ids[at], np.concatenate([[0], ends])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def clear_features(yes: np.ndarray, no: np.ndarray, n_yes: float, n_no: float) -> np.ndarray:
    """Features whose share differs between the classes by more than ``CLEAR`` standard errors."""
    some, rest = max(n_yes, 1), max(n_no, 1)
    share = (yes + no) / max(n_yes + n_no, 1)
    error = np.sqrt(share * (1 - share) * (1 / some + 1 / rest)) + 1e-12
    return np.abs(yes / some - no / rest) > CLEAR * error


def train(features: Features, target: np.ndarray, width: int, told: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression on the presence of features; the last one is the bias.

    Only clear features take part, so that the many words which say nothing add no noise. ``told`` has,
    for labels 0 and 1, how many unlabelled documents with each feature got that label, and last how
    many did in all. The log-odds that these counts give each feature, scaled to fit the labelled documents,
    are where the regression starts; so features that no labelled document has get a weight as well.
    """
    ids, first = features
    n, n_yes = len(target), target.sum()
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(first))
    yes = np.bincount(ids[(target > 0)[owner]], minlength=width)
    no = np.bincount(ids, minlength=width) - yes
    hints = np.zeros(width)
    if told.any():
        all_no, all_yes = told + [np.append(no, n - n_yes), np.append(yes, n_yes)]
        hints = np.log((all_yes[:-1] + 0.5) / (all_yes[-1] + 1)) - np.log((all_no[:-1] + 0.5) / (all_no[-1] + 1))
        hints[(np.abs(hints) < STRONG) | ~clear_features(all_yes[:-1], all_no[:-1], all_yes[-1], all_no[-1])] = 0
    w, bias = np.zeros(width), np.log((n_yes + 1) / (n - n_yes + 1))
    start = np.zeros(n)
    if hints.any():
        start = sums(features, hints)
        factor, bias = calibrate(start, target)
        hints, start = factor * hints, factor * start
    used = clear_features(yes, no, n_yes, n - n_yes)[ids]
    ids, owner = ids[used], owner[used]
    # A first slope below 1 makes small steps, so what is explained already stays as it is.
    squares, bias_squares = np.ones(width), 1.0
    for _ in range(steps):
        off = sigmoid(np.bincount(owner, w[ids], n) + start + bias) - target
        slope = np.bincount(ids, off[owner], width) + 0.1 * w
        squares += slope ** 2
        w -= 0.5 * slope / np.sqrt(squares)
        bias_squares += off.sum() ** 2
        bias -= 0.5 * off.sum() / np.sqrt(bias_squares)
    return np.append(w + hints, bias)


def calibrate(score: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a view's scores into log-odds (Platt scaling by Newton steps)."""
    scale = max(float(np.abs(score).max(initial=0)), 1e-9)
    x = np.stack([score / scale, np.ones(len(score))], 1)
    soft = np.where(target > 0, (target.sum() + 1) / (target.sum() + 2), 1 / (len(target) - target.sum() + 2))
    w = np.zeros(2)
    for _ in range(30):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - soft) + 1e-3 * w)
    return max(w[0] / scale, 0.0), w[1]


def fit_views(views: tuple[Features, Features], target: np.ndarray, told: tuple[np.ndarray, np.ndarray]) -> tuple[list[View], float]:
    """Each view's weights and offset, whose sum with a document's features gives its log-odds, and the
    log-odds without any evidence.

    ``target`` is 0, 1 or NaN for documents without this label. Every fifth labelled document is kept for
    calibration. ``told`` has the counts of unlabelled documents for each view (see ``train``).
    """
    labelled = np.flatnonzero(~np.isnan(target))
    held, learn = labelled[::5], np.delete(labelled, np.s_[::5])
    fitted = []
    for view, width, counts in zip(views, (WORDS, FACTS), told):
        model = train(pick(view, learn), target[learn], width, counts)
        slope, shift = calibrate(sums(pick(view, held), model) + model[-1], target[held])
        fitted.append(((slope * model[:-1]).astype(np.float32), float(slope * model[-1] + shift)))
    prior = (target[held].sum() + 1) / (len(held) + 2)
    return fitted, float(np.log(prior / (1 - prior)))


def _tell(models: dict[str, tuple[list[View], float]]):
    """Counts unlabelled documents by feature and by the label that the other view is confident of."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros((2 * len(models), width + 1), np.int64) for width in (WORDS, FACTS)]
        for batch in slices(batches):
            views = word_features(batch.column("text")), fact_features(batch)
            for i, (name, (fitted, prior)) in enumerate(models.items()):
                free = batch.column(name).is_null().to_numpy(zero_copy_only=False)
                gains = [sums(view, w) + b - prior for view, (w, b) in zip(views, fitted)]
                for (ids, first), gain, total in zip(views, gains[::-1], counts):
                    for label, sure in enumerate((free & (gain < -CONFIDENT), free & (gain > CONFIDENT))):
                        total[2 * i + label, :-1] += np.bincount(ids[np.repeat(sure, np.diff(first))], minlength=total.shape[1] - 1)
                        total[2 * i + label, -1] += sure.sum()
        both = np.concatenate(counts, 1)
        seen = np.flatnonzero(both.any(0))
        yield pa.record_batch([pa.array(seen, pa.int32()), *[pa.array(x[seen]) for x in both]],
                              ["feature", *[f"{name}_{label}" for name in models for label in (0, 1)]])
    return scan


def _score(models: list):
    used = np.any([w != 0 for w, _, _ in models], 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, facts = word_features(batch.column("text"), used), fact_features(batch)
            scores = [pa.array(sigmoid(sums(words, w) + sums(facts, f) + b)) for w, f, b in models]
            yield pa.record_batch([batch.column("doc_id"), batch.column("mark"), *scores], ["doc_id", "mark", "quality", "toxicity"])
    return scan


def _joined(parts: list[Features]) -> Features:
    sizes = np.concatenate([[0], *[np.diff(first) for _, first in parts]])
    return np.concatenate([ids for ids, _ in parts]), np.cumsum(sizes)


def score_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Scores every document: the probabilities of good ``quality`` and of ``toxicity``, and ``keep``.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; ``labels`` has ``doc_id`` and, as 0, 1 or null, ``quality``
    and ``toxic``. ``keep`` is true where the document is likely good and not toxic. Both models are trained
    on at most ``max_labelled`` labelled documents and all others; where fewer than ten labels of a kind or only
    one class are known, that score is 0.5 for all and has no part in ``keep``. Null texts are empty ones,
    null metadata are a value of their own. Of repeated labels the smallest counts. Repeated rows get
    equal scores. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    by_hash = F.xxhash64("doc_id", F.lit(7))
    known = F.broadcast(stage(
        labels.filter("quality is not null or toxic is not null").orderBy(by_hash, "doc_id", "quality", "toxic").limit(max_labelled)
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("toxic").alias("toxic")), "labelled-sample"))
    texts = docs.select("doc_id", "text", "source", "lang")
    # The sample's size is bounded by the parameter.
    sample = texts.join(known, "doc_id").mapInArrow(_sample, "quality int, toxic int, words binary, facts binary")
    rows = sorted(sample.collect(), key=lambda r: (r.words, r.facts, str(r.quality), str(r.toxic)))
    words, facts = (_joined([(np.zeros(0, np.int32), np.zeros(1, int)), *[
        (ids := np.frombuffer(r[name], np.int32), np.array([0, len(ids)])) for r in rows]]) for name in ("words", "facts"))
    targets = {name: np.array([np.nan if r[name] is None else float(r[name] > 0) for r in rows]) for name in ("quality", "toxic")}
    del rows
    seen = {name: target[~np.isnan(target)] for name, target in targets.items()}
    sure = [len(x) >= 10 and 0 < x.sum() < len(x) for x in seen.values()]
    taught = [name for name, known_well in zip(targets, sure) if known_well]
    told = {name: (np.zeros((2, WORDS + 1)), np.zeros((2, FACTS + 1))) for name in taught}
    fitted = {name: fit_views((words, facts), targets[name], told[name]) for name in taught}
    for _ in range(ROUNDS - 1 if taught else 0):
        columns = [f"{name}_{label}" for name in taught for label in (0, 1)]
        found = (texts.join(known, "doc_id", "left").mapInArrow(_tell(fitted), ", ".join(["feature int", *[f"{c} long" for c in columns]]))
                 .groupBy("feature").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        for name in taught:
            counts = np.zeros((2, WORDS + FACTS + 2))
            for label in (0, 1):
                counts[label, found["feature"].to_numpy()] = found[f"{name}_{label}"].to_numpy()
            told[name] = counts[:, :WORDS + 1], counts[:, WORDS + 1:]
        fitted = {name: fit_views((words, facts), targets[name], told[name]) for name in taught}
    models = []
    for name in targets:
        (w, b), (f, c), prior = (*fitted[name][0], fitted[name][1]) if name in taught else ((np.zeros(WORDS), 0.0), (np.zeros(FACTS), 0.0), 0.0)
        models.append((w, f, b + c - prior))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", text_mark().alias("mark"), "text", "source", "lang").mapInArrow(
        _score(models), f"doc_id {id_type}, mark long, quality double, toxicity double")
    good = F.lit(not sure[0]) | (F.col("quality") >= 0.5)
    return scored.withColumn("keep", good & (F.lit(not sure[1]) | (F.col("toxicity") < 0.5)))


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        columns = []
        for ids, first in (word_features(batch.column("text")), fact_features(batch)):
            ids = ids.astype(np.int32)
            columns.append(pa.array([ids[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()))
        yield pa.record_batch([batch.column("quality").cast(pa.int32()), batch.column("toxic").cast(pa.int32()), *columns],
                              ["quality", "toxic", "words", "facts"])
