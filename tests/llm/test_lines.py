from collections import defaultdict

from pyspark.sql import functions as F

from drivelog.llm import lines

SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, key string, batch int"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_documents):
    """Counts every key in a plain loop."""
    holders = defaultdict(set)
    for i, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[lower(line).strip(SPACE)].add(i)
    out = []
    for doc_id, text in rows:
        old = (text or "").split("\n")
        new = [x for x in old if not (k := lower(x).strip(SPACE)) or len(holders[k]) < min_documents]
        out.append((doc_id, "\n".join(new), len(old), len(old) - len(new)))
    return sorted(out, key=repr)


def test_drops_lines_of_many_documents(spark):
    shared = ["  Read more\t", "read MORE", "READ more\r"]
    rows = [(i, f"own {i}\n{shared[i % 3]}\n\nÉté\n{'été' if i % 2 else 'ÉTÉ'}\npair {i // 2}") for i in range(12)]
    rows += [(50, None), (51, ""), (52, "read more"), (52, "read more"), (None, "x\nread more\nread more"),
             (53, "long " * 50_000 + "\nread more"), (54, " read more")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    for least in (2, 6, 12):
        out = lines.drop_repeated_lines(df, min_documents=least)
        got = sorted(((r.document.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()), key=repr)
        assert got == expected(rows, least)
    kept = lines.with_text(df, out)
    assert kept.columns == df.columns and kept.filter(F.col("key") == "clash").count() == len(rows)


def test_empty_table(spark):
    assert lines.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_table_stays(spark):
    from drivelog.plans.staging import _WRITTEN

    before = len(spark.catalog.listTables())
    lines.drop_repeated_lines(spark.createDataFrame([(i, "a\nb", "", 1) for i in range(3)], SCHEMA), min_documents=2).count()
    assert len(spark.catalog.listTables()) == before
    assert any("line_run_" in path for path in _WRITTEN[spark.sparkContext.applicationId])


def test_runs_are_compacted_and_keep_counts(spark):
    runs = lines.LineRuns(spark, min_documents=4, fanout=2)
    for batch in (["a", "b"], ["a", "c"], ["a", "b"], ["a", "d"], ["a", "b"], ["b"]):
        runs.add(spark.createDataFrame([(x.encode(),) for x in batch], "key binary"))
    assert [len(level) for level in runs.levels] == [0, 1, 1]
    assert {bytes(r.key) for r in runs.repeated().collect()} == {b"a", b"b"}
