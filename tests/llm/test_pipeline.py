import os

import corpus_pipeline as pipeline
from drivelog.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i} tells" for i in range(40))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)


def kept(stage, spark, texts, folder=""):
    docs = table(spark, texts)
    assert stage(spark, docs.limit(0), folder).count() == 0
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted((r.doc_id, r.text) for r in out.collect())


def test_texts_without_letters_go(spark):
    texts = [(1, None), (2, ""), (3, "12 ++"), (4, "the night"), (4, "the night")]
    assert kept(pipeline.keep_known_languages, spark, texts) == texts[3:]


def test_shared_lines_go(spark):
    texts = [(i, f"own {i}\nRead more") for i in range(10)] + [(20, None), (21, "")]
    assert kept(pipeline.drop_shared_lines, spark, texts) == [(i, f"own {i}") for i in range(10)] + [(20, ""), (21, "")]


def test_one_of_each_group_of_copies_stays(spark):
    texts = [(1, LONG), (2, LONG), (3, LONG + "\n"), (4, LONG[::-1]), (5, None), (6, "")]
    assert kept(pipeline.drop_near_duplicates, spark, texts) == [(1, LONG), (4, LONG[::-1]), (5, None)]


def test_benchmark_passages_go(spark, tmp_path):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, "so " + LONG), (2, "a clean text"), (3, None), (4, "so " + LONG + " x" * 2000)]
    assert kept(pipeline.drop_benchmark_passages, spark, texts, str(tmp_path)) == [texts[1], texts[2], texts[3]]


def test_all_stages(spark, tmp_path):
    texts = [(1, LONG + "\nshared"), (2, LONG + "\nSHARED"), (3, "12"), (4, "a clean text\nshared"), (5, None), (6, "night " * 3000)]
    texts += [(10 + i, " ".join(f"own{i}x{j}" for j in range(30)) + "\nshared") for i in range(10)]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[-1][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {1, 4, 6, *range(10, 19)}
    coder = packing.coder(open(os.path.join(packing.default_tokenizer()), encoding="utf-8").read())
    want = [*coder.encode("a clean text"), packing.END]
    assert [memoryview(r.ids).cast("I").tolist() for r in pieces if r.doc_id == 4] == [want]
    assert all(r.length <= packing.CAPACITY for r in pieces)


def test_languages_are_named_and_packed_apart(spark):
    english, german = "the night is over and they went there with this", "der Hund und die Katze sind nicht mehr zu Hause"
    texts = [(i, f"{german if i % 2 else english} {i}", "de" if i % 2 else "en", "web", 9) for i in range(60)]
    docs = spark.createDataFrame([*texts, (60, german, "en", "web", 9), (61, english, None, "web", 9)], SCHEMA)
    named = pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id: r.lang for r in named.collect()} == {i: "de" if i % 2 else "en" for i in range(60)} | {60: "de", 61: "en"}
    pieces = pipeline.pack_sequences(spark, named, "").collect()
    assert len(pieces) == 62 and {(r.sequence_id, r.lang) for r in pieces} == {(0, "de"), (1, "en")}
