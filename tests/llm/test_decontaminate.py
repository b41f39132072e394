import random
import re

from drivelog.llm.decontaminate import find_passages

DOCS, ITEMS = "doc_id long, text string, row string", "item_id long, text string, words int"


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, items, window):
    w, hit, found = words(text), set(), set()
    for item_id, passage in items:
        p = words(passage)
        n = min(window, len(p))
        for i in range(len(p) - n + 1 if p else 0):
            for j in range(len(w) - n + 1):
                if w[j:j + n] == p[i:i + n]:
                    hit |= set(range(j, j + n))
                    found |= {str(item_id)} - {"None"}
    return len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w)


def test_equals_plain_search(spark):
    rng = random.Random(5)
    text = lambda n, v=6: " ".join(rng.choice("the of and été x1 Rare_word".split()[:v]) for _ in range(n))
    items = [(i, text(rng.choice((1, 2, 3, 5, 8, 13, 20)))) for i in range(8)]
    items += [(20, None), (21, ""), (22, "..."), (None, "a b c"), (22, "Éa! b"), (22, "twelve words " * 10)]
    # White space outside ASCII belongs to words, within a passage and just before it.
    spaced = "qui\u00a0? dit\u3000il a b c d e f g h i j k l m n o"
    items.append((30, spaced))
    docs = [None, "", "--", "a b c", "éa b Éa B", "the", "x" * 200_000, text(30_000)]
    for _ in range(40):
        part = words(rng.choice(items)[1])
        docs.append(text(rng.randrange(20)) + " , " + " ".join(part[:rng.choice((5, 30))]) + "; " + text(rng.randrange(300), 5))
    docs += ["TWELVE, words\n" * 10 + "y " * 380, "TWELVE, words\n" * 10 + "y " * 381, docs[-1]]
    docs += [spaced, "x\u00a0y z\u3000 " + spaced, "u\u3000v w\u00a0x " + spaced[12:] + " y\u2028z", spaced.replace("\u00a0", " ")]
    df = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(docs)] + [(3, "a b c", "z")], DOCS)
    bench = spark.createDataFrame([(*x, 1) for x in items], ITEMS)
    for window in (13, 4):
        got = [(r.doc_id or 0, r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_passages(df, bench, window).collect()]
        assert sorted(got) == sorted([(i, *expected(t, items, window)) for i, t in [*enumerate(docs), (3, "a b c")]])


def test_items_of_one_template(spark):
    """What 50 items share is found once, and all of them are listed."""
    shared = " ".join(f"w{i}" for i in range(20))
    items = [(i, f"{shared} own{i}") for i in range(50)]
    docs = spark.createDataFrame([(1, f"x {shared} y", ""), (2, f"{shared} own7", ""), (3, "w1 w2", "")], DOCS)
    got = {r.doc_id: (r.n_hit, r["items"]) for r in find_passages(docs, spark.createDataFrame([(*x, 1) for x in items], ITEMS)).collect()}
    every = sorted(str(i) for i in range(50))
    assert got == {1: (20, every), 2: (21, every), 3: (0, [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "")], DOCS)
    items = spark.createDataFrame([(1, "a b", 1)], ITEMS)
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).first().n_hit == 0
