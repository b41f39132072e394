import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from drivelog.llm import language
from drivelog.llm.language import declared_language, identify, page_text

WORDS = {"en": "the and of this that with from house water night".split(),
         "de": "der und die nicht mit auf haus wasser nacht schön".split()}
SCHEMA = "source long, text string, markup string, host string, language string"


def rows(rng, n):
    out = []
    for i in range(n):
        real = "de" if i % 3 else "en"
        host = f"h{i % 7}.site.de" if real == "de" else f"h{i % 5}.site.com"
        said = {"en": "de", "de": "en"}[real] if rng.random() < 0.1 else real
        out.append((i, " ".join(rng.choice(WORDS[real]) for _ in range(rng.randrange(3, 60))), said + "-XX", host, real))
    return out


def test_languages_of_texts_and_origins(spark):
    plain = rows(random.Random(1), 600)
    # The last ones have a text that fits both languages, so their origin decides.
    odd = [(1000, None, "en", "h1.site.com", ""), (1001, "12 --", "en", None, ""), (1002, "", None, None, ""),
           (1003, "der und nicht " * 60_000, "en", None, ""), (1004, "der und nicht auf haus", None, None, ""),
           (1005, "xqzj wvkx qqzx jjwq " * 20, "??", "a.b", ""), (1006, "ht ht ", "de", "new.site.de", ""), (1007, "ht ht ", "en", "new.site.com", "")]
    df = spark.createDataFrame(plain + odd + [odd[0]], SCHEMA)
    got = {r.source: (r.language, r.probability) for r in identify(df).collect()}
    assert len(got) == 608
    assert sum(got[i][0] == real for i, *_, real in plain) >= 597
    assert [got[i][0] for i in range(1000, 1008)] == ["zxx", "zxx", "zxx", "de", "de", "und", "de", "en"]
    assert all(0 < p <= 1 for _, p in got.values())
    assert identify(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10_000, 100_000])
def test_a_small_language_in_tables_of_any_size(spark, size):
    """20 documents are in a third language."""
    pick = lambda words: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(25)), lambda i: F.element_at(
        F.array(*map(F.lit, words)), (1 + F.pmod(F.xxhash64("doc_id", i), F.lit(len(words)))).cast("int"))), " ")
    small = F.col("doc_id") % (size // 20) == 0
    lang = F.when(small, "cy").when(F.col("doc_id") % 3 == 0, "en").otherwise("de")
    text = F.when(small, pick("mae yr hwn ddim gyda tŷ dŵr nos llyfr wrth".split())).when(lang == "en", pick(WORDS["en"])).otherwise(pick(WORDS["de"]))
    docs = spark.range(size).withColumnRenamed("id", "doc_id").select("doc_id", text.alias("text"), lang.alias("lang"), F.lit("web").alias("source"))
    found = identify(docs.select(F.col("doc_id").alias("source"), "text", F.col("lang").alias("markup"), F.col("source").alias("host")))
    assert {r.language: r["count"] for r in found.filter(F.col("source") % (size // 20) == 0).groupBy("language").count().collect()} == {"cy": 20}
    assert keep_known_languages(spark, docs, "").filter("lang = 'cy'").count() == 20
    undeclared = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, undeclared, "").count() == size


def test_long_texts_count_alike_in_any_block(monkeypatch):
    texts = ["the night and water " * n for n in (1, 400, 3, 700)]
    batch = pa.record_batch([pa.array(["en"] * 4), pa.array(texts)], ["markup", "text"])
    counts = []
    for block in (1 << 20, 1000):
        monkeypatch.setattr(language, "BLOCK", block)
        counts.append([b.to_pydict() for b in language._count(["en"])(iter([batch]))])
    assert counts[0] == counts[1]


def test_page_parts(spark):
    html = "<!DOCTYPE html><HTML class=x lang='fr'><style>p{}</style><!-- a <b> --><p>Un&eacute; mot<br>deux<script>if(a<b)</script>"
    r = spark.createDataFrame([(html,)], "html string").select(page_text(F.col("html")).alias("t"), declared_language(F.col("html")).alias("l")).first()
    assert r.t.split() == ["Un", "mot", "deux"] and r.l == "fr"
