import random

from drivelog.llm.quality import score_documents

# All texts are made up for the test: "badword" forms stand for insults, "#!" for junk.
DOCS = "doc_id long, text string, source string, lang string, quality double"
LABELS = "doc_id long, quality int, toxic int"


def corpus(rng, n):
    docs, labels = [], []
    for i in range(n):
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randrange(20, 200))]
        toxic, good = rng.random() < 0.2, rng.random() < 0.8
        if toxic:
            words[rng.randrange(len(words))] = "badword" + rng.choice(("", "s", "ing", "er"))
        text = " ".join(words if good else [w.upper() + "#!" for w in words])
        docs.append((i, text, f"s{i % 5}", "en", 0.0))
        labels.append((i, int(good), int(toxic)))
    return docs, labels


def test_scores_of_held_out_documents(spark):
    docs, labels = corpus(random.Random(1), 1500)
    odd = [(None, None, None, None, None), (5000, "", "s1", "en", 0.0), (5001, "long text " * 50_000, "s1", "en", 0.0), docs[0]]
    df = spark.createDataFrame(docs + odd, DOCS)
    known = spark.createDataFrame(labels[:1000] + [(1, None, None), (None, 1, 0), labels[3]], LABELS)
    rows = score_documents(df, known).collect()
    assert len(rows) == 1504 and all(0 <= r.quality <= 1 and 0 <= r.toxicity <= 1 for r in rows)
    got = {r.doc_id: r for r in rows}
    held = labels[1000:]
    assert sum((got[i].quality >= 0.5) == bool(good) for i, good, _ in held) >= 490
    assert sum((got[i].toxicity >= 0.5) == bool(toxic) for i, _, toxic in held) >= 490
    assert sum(got[i].keep == bool(good and not toxic) for i, good, toxic in held) >= 485


def test_marks_that_only_unlabelled_documents_have(spark):
    """Sources tell what a word means that no labelled document has and few of the others have."""
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(42_000):
        toxic = rng.random() < 0.2
        words = [f"w{int(rng.expovariate(0.05))}" for _ in range(30)]
        if toxic:
            words[3] = "badword" if i < 2000 or rng.random() < 0.996 else "newbadword"
        docs.append((i, " ".join(words), f"{'rude' if toxic else 'calm'}{i % 3}", "en", 0.0))
        if i < 2000:
            labels.append((i, None, int(toxic)))
    plain = " ".join(f"w{i}" for i in range(30))
    docs += [(50_000, plain + " newbadword", "other", "en", 0.0), (50_001, plain + " newword", "other", "en", 0.0)]
    scored = score_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    got = {r.doc_id: r.toxicity for r in scored.filter("doc_id >= 50000").collect()}
    assert got[50_000] > 10 * got[50_001], got


def test_without_labels_or_documents(spark):
    docs, labels = corpus(random.Random(2), 12)
    df, known = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    assert {(r.quality, r.toxicity, r.keep) for r in score_documents(df, known.limit(0)).collect()} == {(0.5, 0.5, True)}
    assert score_documents(df.limit(0), known).count() == 0
