import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from drivelog.llm import packing

SCHEMA = "doc_id long, text string, row string, length int"


def test_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for capacity in (7, 20, 64):
        counts = {n: rng.randrange(1, 30) for n in range(1, capacity + 1) if rng.random() < 0.5}
        rows, total = packing.plan_slots(counts, capacity)
        used = defaultdict(list)
        for length, rank, until, first, per, offset in rows:
            for i in range(until - rank):
                used[first + i // per].append((offset + i % per * length, length))
        assert sorted(n for s in used.values() for _, n in s) == sorted(n for n, c in counts.items() for _ in range(c))
        for s in used.values():
            s.sort()
            assert [at for at, _ in s] == [sum(n for _, n in s[:i]) for i in range(len(s))]
            assert sum(n for _, n in s) <= capacity
        room = []
        for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fit = min((r for r in room if r >= n), default=None)
            if fit is None:
                room.append(capacity - n)
            else:
                room[room.index(fit)] -= n
        assert len(used) == total == len(room)


def test_pieces_round_trip(spark):
    rng = random.Random(4)
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", None, "", " ", "a", "word " * 3000, "é　漢字 \U0001f600 <|endoftext|> don't  \n\n x\r\t1234"]
    texts += ["".join(rng.choice("ab é\n\t 12.'ß漢\U0001f600\x00") for _ in range(rng.randrange(90))) for _ in range(60)]
    df = spark.createDataFrame([(i if i else None, t, "clash", 1) for i, t in enumerate(texts)] + [(5, "a", "", 2)], SCHEMA)
    rows = packing.pack(df, packing.default_tokenizer(), capacity=64).collect()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.checksum == zlib.crc32(r.ids) and (r.piece == 0 or r.length == 64)
        docs[r.doc_id or 0].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        got = sorted(docs[i])
        if i == 5:
            assert [p[2] for p in got] == [want, want]
            continue
        assert [x for p in got for x in p[2]] == want
        assert [p[1] for p in got] == [sum(len(q[2]) for q in got[:k]) for k in range(len(got))]
    for s in sequences.values():
        s.sort()
        assert [at for at, _ in s] == [sum(n for _, n in s[:i]) for i in range(len(s))] and sum(n for _, n in s) <= 64
    assert packing.pack(df.limit(0), packing.default_tokenizer()).count() == 0
