"""Language identification that fuses a text model with what is known of a page's origin.

For each language the posterior is the product of three parts:

- the likelihood of the text's letter trigrams;
- the likelihood of the language that the markup declares, given the real one;
- the prior of the host, smoothed towards its domain, that towards the address suffix (``de``,
  ``org``), and that towards all rows. A host with few pages thus follows its surroundings.

All of it is learned from the table itself by grouped counts: trigrams under the declared languages,
then declarations and hosts under the languages that the texts alone suggest. ``und`` (undetermined)
takes part as a language in which every trigram is as likely as any other, so it also stands for languages
that nothing was learned of. Texts without letters are in no language at all, ``zxx``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.llm.rows import stage_rows
from drivelog.llm.textscan import BLOCK, text_buffer
from drivelog.plans.staging import stage
from drivelog.session import ship_package

UNKNOWN = "und"
NO_LANGUAGE = "zxx"
SLOTS = 1 << 13
#: Trigrams overlap, so each letter is seen three times.
TEMPER = 1 / 3
#: Trigrams that one text adds to its declared language at most, but for rounding up.
FULL = 2000
#: Pages that a level's parent counts for.
STRENGTH = 10.0
#: A declared language joins the model from so many rows on, however large the table is.
LEAST_ROWS = 10
#: The model has one row of counts for each language. Of more declared ones, junk among them, those with the most
#: rows join it.
MOST_LANGUAGES = 128


def _letters() -> np.ndarray:
    t = np.full(256, 32, np.uint32)
    t[97:123] = np.arange(97, 123)
    t[65:91] = np.arange(97, 123)
    t[128:] = np.arange(128, 256)
    return t


LETTERS = _letters()


def _trigrams(column: pa.Array):
    """Yields ``(texts, edges, slots)`` by block: slots of the trigrams of some texts, with each text's first.

    Slot 0 stands for no trigram: one without a letter in its middle, or that begins with a text's last byte.
    """
    data, offsets = text_buffer(column)
    for lo in range(0, len(data), BLOCK):
        hi = min(lo + BLOCK, len(data))
        c = LETTERS[data[lo:hi + 2]]
        n = hi - lo
        c = np.concatenate([c, np.full(n + 2 - len(c), 32, np.uint32)])
        first, last = np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, hi, "left")
        texts = np.arange(first, last)
        texts = texts[offsets[texts] < offsets[texts + 1]]
        ends = offsets[texts + 1] - lo
        third = c[2:].copy()
        third[ends[(ends >= 2) & (ends < n + 2)] - 2] = 32  # what follows a text's last letter is a space
        h = (c[:n] * np.uint32(0x9E3779B1) ^ c[1:n + 1] * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35) + third * np.uint32(0x27D4EB2F)
        slots = 1 + (h ^ h >> np.uint32(15)) % np.uint32(SLOTS - 1)
        slots[c[1:n + 1] == 32] = 0
        slots[ends[(ends >= 1) & (ends <= n)] - 1] = 0
        yield texts, np.maximum(offsets[texts] - lo, 0), slots


def _count(languages: list[str]):
    numbers = {x: i for i, x in enumerate(languages)}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), SLOTS), np.int64)

        def add(language: int, found: np.ndarray, size: int) -> None:
            # A long text counts for no more than FULL trigrams, so none decides for its language.
            totals[language] += -(-found * FULL // max(FULL, size))

        for batch in batches:
            own = np.array([numbers.get(x, -1) for x in batch.column("markup").to_pylist()])
            last, found, size = -1, np.zeros(SLOTS, np.int64), 0
            for texts, edges, slots in _trigrams(batch.column("text")):
                for text, a, b in zip(texts, edges, [*edges[1:], len(slots)]):
                    if own[text] >= 0:
                        part = np.bincount(slots[a:b], minlength=SLOTS)
                        if text == last:  # it began in an earlier block
                            found, size = found + part, size + b - a
                            continue
                        if size:
                            add(own[last], found, size)
                        last, found, size = text, part, b - a
            if size:
                add(own[last], found, size)
        totals[:, 0] = 0
        where, slots = np.nonzero(totals)
        yield pa.record_batch([pa.array(where, pa.int32()), pa.array(slots, pa.int32()), pa.array(totals[where, slots])],
                              ["language", "slot", "n"])
    return scan


def _score(model: np.ndarray):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, seen = np.zeros((batch.num_rows, len(model))), np.zeros(batch.num_rows, np.int64)
            for texts, edges, slots in _trigrams(batch.column("text")):
                if len(texts):
                    seen[texts] += np.add.reduceat(slots > 0, edges, dtype=np.int64)
                    for i, row in enumerate(model):
                        totals[texts, i] += np.add.reduceat(row[slots], edges)
            yield pa.record_batch([batch.column("source"), batch.column("markup"), batch.column("host"), pa.array(seen),
                                   pa.array(totals.tolist(), pa.list_(pa.float64()))],
                                  ["source", "markup", "host", "letters", "fit"])
    return scan


def _shares(rows: DataFrame, key: str, languages: list[str], parent: Column) -> Column:
    """Aggregates: each language's share of a group of counts, smoothed towards ``parent`` (an array)."""
    counts = F.array(*[F.sum(F.when(F.col("guess") == x, F.col("n")).otherwise(0)) for x in languages])
    return rows.groupBy(key).agg(counts.alias("own"), F.first(parent).alias("up")).select(
        key, F.zip_with("own", "up", lambda n, p: (n + STRENGTH * p) / (F.aggregate("own", F.lit(0.0), lambda a, x: a + x) + STRENGTH))
        .alias("prior"))


def identify(rows: DataFrame) -> DataFrame:
    """The most likely language of each row and its probability.

    ``rows`` has ``text``, ``markup`` (the declared language, such as ``en`` or ``en-GB``), ``host``, and in
    ``source`` whatever tells rows apart. Returns ``source``, ``language`` and ``probability``. A text without
    letters, also a null one, is ``zxx`` with probability 1. A null or unknown declaration says nothing, and
    a null host follows all rows. Equal rows get equal answers; of equally likely languages the last in
    alphabetical order is named. Without any declaration in the whole table every text with letters is ``und``.
    An empty table gives an empty result.
    """
    ship_package(rows.sparkSession)
    source = rows.schema["source"].dataType.simpleString()
    declared = F.lower(F.regexp_extract(F.coalesce("markup", F.lit("")), "^([A-Za-z]+)", 1))
    rows = rows.select("source", declared.alias("markup"), F.coalesce("host", F.lit("")).alias("host"), "text")
    declared = rows.filter(~F.col("markup").isin("", UNKNOWN, NO_LANGUAGE)).groupBy("markup").agg(F.count(F.lit(1)).alias("n"))
    known = sorted(r.markup for r in declared.filter(F.col("n") >= LEAST_ROWS)
                   .orderBy(F.desc("n"), "markup").limit(MOST_LANGUAGES).collect())
    languages = [*known, UNKNOWN]
    counts = np.ones((len(languages), SLOTS))
    found = (rows.select("markup", "text").mapInArrow(_count(known), "language int, slot int, n long")
             .groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow())
    counts[found["language"].to_numpy(), found["slot"].to_numpy()] += found["n"].to_numpy()
    counts[:, 0] = 0
    model = np.log(np.maximum(counts, 1e-300) / counts.sum(1, keepdims=True))
    model[:, 0] = 0
    scored = stage_rows(rows.mapInArrow(
        _score(model), f"source {source}, markup string, host string, letters long, fit array<double>"), "language-fits")

    names = F.array(*[F.lit(x) for x in languages])
    best = lambda scores: F.array_max(F.arrays_zip(scores.alias("s"), names.alias("language")))
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    guessed = stage(scored.filter("letters > 0").groupBy(
        "host", "markup", best(F.col("fit"))["language"].alias("guess")).agg(F.count(F.lit(1)).alias("n"))
        .select("*", domain.alias("domain"), F.regexp_extract("host", r"\.([^.]+)$", 1).alias("suffix")), "language-counts")
    total = {r.guess: r.n for r in guessed.groupBy("guess").agg(F.sum("n").alias("n")).collect()}
    share = F.array(*[F.lit((total.get(x, 0) + 1) / (sum(total.values()) + len(languages))) for x in languages])
    by_suffix = _shares(guessed, "suffix", languages, share)
    by_domain = _shares(guessed.join(by_suffix, "suffix"), "domain", languages, F.col("prior"))
    by_host = stage(_shares(guessed.join(by_domain, "domain"), "host", languages, F.col("prior")), "host-priors")

    pairs = {(r.guess, r.markup): r.n for r in guessed.filter(F.col("markup").isin(known))
             .groupBy("guess", "markup").agg(F.sum("n").alias("n")).collect()}
    said = dict.fromkeys(languages, 0)
    for (guess, _), n in pairs.items():
        said[guess] += n
    # One row for each known language.
    told = F.broadcast(rows.sparkSession.createDataFrame(
        [(m, [float(np.log((pairs.get((x, m), 0) + 1) / (said[x] + len(known)))) for x in languages]) for m in known],
        "markup string, told array<double>"))
    scores = F.zip_with(F.zip_with("fit", F.coalesce("prior", share), lambda f, p: f * TEMPER + F.log(p)),
                        F.coalesce("told", F.array(*[F.lit(0.0)] * len(languages))), lambda a, b: a + b)
    judged = scored.join(by_host, "host", "left").join(told, "markup", "left").select("source", "letters", scores.alias("scores"))
    top = best(F.col("scores"))
    sure = 1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("scores")))
    empty = F.col("letters") == 0
    return judged.select("source", F.when(empty, NO_LANGUAGE).otherwise(top["language"]).alias("language"),
                         F.when(empty, 1.0).otherwise(sure).alias("probability"))


def page_text(html: Column) -> Column:
    """What a page shows: its markup without tags, scripts, styles, comments and character references."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def declared_language(html: Column) -> Column:
    return F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang=["']?([A-Za-z-]+)""", 1)
