import os
import random

import pytest
import sentencepiece

from drivelog.llm import sentencepieces
from drivelog.llm.sentencepieces import CharacterMap, Encoder, default_model, encode_documents, message_fields

TEXTS = ["", " ", "  a b ", "Hello  world\n\tx", " ▁a▁▁b▁", "日本語 テキスト　x", "🎉👩‍👩‍👧 z", "\x00\x01abc", "é ﬁ Ａ ½", "가", "<0x41></s>"]


def texts(count):
    rng = random.Random(1)
    return TEXTS + ["".join(rng.choice("ab c  \n\té▁日🎉ﬁＡ́½") for _ in range(rng.randrange(50))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


@pytest.mark.parametrize("section", [3, sentencepieces.SECTION])
def test_pieces_and_spans_are_those_of_the_library(library, monkeypatch, section):
    monkeypatch.setattr(sentencepieces, "SECTION", section)
    with open(default_model(), "rb") as f:
        coder = Encoder(f.read())
    for text in texts(300):
        ids, starts, ends = coder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert [*zip(starts, ends)] == [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces], text


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "nmt_nfkc_cf"])
def test_compiled_maps_normalise_as_the_library_does(rule):
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    characters = CharacterMap(message_fields(normalizer.serialized_model_proto())[sentencepieces.NORMALIZER])
    for text in texts(500):
        normal, sources = characters.normalise(text.encode())
        want, offsets = normalizer.normalize(text, with_offsets=True)
        assert normal.decode() == want, text
        if want and text.isascii():
            firsts = [i for i, byte in enumerate(normal) if byte & 0xC0 != 0x80]
            assert [*sources[firsts], sources[-1]] == list(offsets), text


def test_whole_documents(spark, library):
    given = [None, *TEXTS, "ab " * 400_000, "é" * 300_000, "a" * 300_000, "\n" * 200_000]
    rows = [(i // 2, t, "x", 1) for i, t in enumerate(given)] + [(0, None, None, 1), (None, "a b", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string, mark int")
    got = encode_documents(df, default_model()).collect()
    assert sorted((r.doc_id or -1, r.ids, r.decoded) for r in got) == sorted(
        (i or -1, ids, library.decode(ids)) for i, t, *_ in rows for ids in [library.encode(t or "") + [library.eos_id()]])
    for r in got:
        assert len(r.ids) == len(r.starts) == len(r.ends) and r.ends[-1] == r.starts[-1]
    assert encode_documents(df.limit(0), os.path.abspath(default_model())).count() == 0
