"""SentencePiece encoding that tells which bytes of the original text each piece stands for.

A text is first normalised by the model's compiled character map: at each place the longest
source string that the map knows is replaced, and every byte of the outcome remembers where its
source begins. The model then cuts the normalised text into pieces, and the pieces' ends are
looked up in that record. Decoding takes the ids alone.

Long texts are cut for the model where no piece of its vocabulary can lie across the cut, so the
memory needed does not grow with a text and the pieces stay the same.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from drivelog.llm.rows import text_mark
from drivelog.llm.textscan import slices
from drivelog.session import ship_package

MODEL = "piece_bpe_32k.model"
#: What stands for a space in pieces.
MARK = "▁".encode()
#: Characters that the model gets at a time, up to the next place where a cut is safe.
SECTION = 1 << 16
NORMALIZER, CHARACTER_MAP, DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES = 3, 2, 3, 4, 5
TRAINER, SPACE_AS_SUFFIX = 2, 24
#: Appended to a serialized model, this overrides its normaliser: no map, no prefix, spaces as they are.
PLAIN = bytes([NORMALIZER << 3 | 2, 8, CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, EXTRA_SPACES << 3, 0, ESCAPE_SPACES << 3, 0])


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def message_fields(data: bytes) -> dict[int, int | bytes]:
    """The fields of a serialized protocol buffer message by number; of repeated ones, the last."""
    at, found = 0, {}

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            found[key >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            found[key >> 3] = data[at:at + size]
            at += size
    return found


class CharacterMap:
    """The normalisation rules of a model: a double-array trie of source strings and their replacements."""

    def __init__(self, spec: bytes):
        fields = message_fields(spec)
        compiled = fields.get(CHARACTER_MAP, b"")
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled, "<u4", size // 4, 4) if size else None
        self.replacements = compiled[4 + size:]
        self.prefix = bool(fields.get(DUMMY_PREFIX, 1))
        self.single_spaces = bool(fields.get(EXTRA_SPACES, 1))
        self.escape = bool(fields.get(ESCAPE_SPACES, 1))

    def longest(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the length of the longest source string that begins there (0: none) and its rule."""
        lengths, rules = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        places, depth = np.arange(len(data)), 0
        nodes = np.full(len(data), int(offset(self.trie[0])), np.int64)
        while len(places):
            letters = data[places + depth]
            nodes = nodes ^ letters
            inside = nodes < len(self.trie)
            units = self.trie[np.where(inside, nodes, 0)]
            known = inside & ((units & np.uint32(0x800000FF)) == letters)
            places, nodes, units = places[known], nodes[known], units[known].astype(np.int64)
            nodes, depth = nodes ^ offset(units), depth + 1
            leaf = units & 256 != 0
            lengths[places[leaf]] = depth
            rules[places[leaf]] = self.trie[nodes[leaf]] & np.uint32(0x7FFFFFFF)
            more = places + depth < len(data)
            places, nodes = places[more], nodes[more]
        return lengths, rules

    def replaced(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``data`` with all rules applied from left to right, and where the source of each byte begins."""
        if self.trie is None:
            # A character's bytes all point to its first one.
            starts = np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0)
            return data, np.maximum.accumulate(starts)
        lengths, rules = self.longest(data)
        plain = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0))
        parts, sources, done = [], [], 0
        for at in np.flatnonzero((lengths > 0) & (data & 0xC0 != 0x80)).tolist():
            if at >= done:
                first = int(rules[at])
                new = self.replacements[first:self.replacements.index(b"\0", first)]
                parts += [data[done:at], np.frombuffer(new, np.uint8)]
                sources += [plain[done:at], np.full(len(new), at)]
                done = at + int(lengths[at])
        return np.concatenate([*parts, data[done:]]), np.concatenate([*sources, plain[done:]])

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and the source of each of its bytes, with one entry more for its end."""
        data = np.frombuffer(text, np.uint8)
        out, sources = self.replaced(data)
        end = len(data)
        if self.single_spaces:
            blank = out == 32
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            out, sources = out[keep], sources[keep]
        if len(out) and self.prefix:
            out, sources = np.concatenate([[np.uint8(32)], out]), np.concatenate([sources[:1], sources])
        if self.escape:
            firsts = np.flatnonzero(out == 32)
            repeats = np.where(out == 32, len(MARK), 1)
            out, sources = np.repeat(out, repeats), np.repeat(sources, repeats)
            for i, byte in enumerate(MARK):
                out[firsts + (len(MARK) - 1) * np.arange(len(firsts)) + i] = byte
        normal = out.astype(np.uint8).tobytes()
        if self.single_spaces:
            space = MARK if self.escape else b" "
            while normal.endswith(space):
                normal = normal[:-len(space)]
            if len(normal) < len(sources):
                end = int(sources[len(normal)])
        return normal, np.append(sources[:len(normal)], end)


class Encoder:
    """A model with its character map, and what is needed to cut texts for it."""

    def __init__(self, model: bytes):
        fields = message_fields(model)
        if isinstance(fields.get(TRAINER), bytes) and message_fields(fields[TRAINER]).get(SPACE_AS_SUFFIX):
            raise ValueError("models that mark spaces at the ends of words are not supported")
        self.characters = CharacterMap(fields.get(NORMALIZER, b""))
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model + PLAIN)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self.pieces.vocab_size())
        names = ["" if self.pieces.is_control(i) or self.pieces.is_byte(i) else self.pieces.id_to_piece(i) for i in numbers]
        self.sizes = np.array([1 if self.pieces.is_byte(i) else len(x.encode()) for i, x in zip(numbers, names)])
        self.single = {x for x in names if len(x) == 1}
        self.joined = {x[i:i + 2] for x in names for i in range(len(x) - 1)}

    def sections(self, text: str) -> Iterator[str]:
        """``text`` in sections that no piece can join: its next character is known and never follows the last."""
        done = 0
        while len(text) - done > SECTION:
            at = done + SECTION
            while at < len(text) and (text[at - 1:at + 1] in self.joined or text[at] not in self.single):
                at += 1
            yield text[done:at]
            done = at
        yield text[done:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, and the bytes of ``text`` where each piece's source starts and ends."""
        normal, sources = self.characters.normalise(text.encode())
        ids, ends, before = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], 0
        for section in self.sections(normal.decode()):
            found = self.pieces.encode(section, return_type="numpy")
            if self.pieces.unk_id() in found:
                # An unknown piece has no size of its own.
                size = [p.end for p in self.pieces.encode(section, return_type="proto").pieces]
            else:
                size = np.cumsum(self.sizes[found])
            ids.append(found)
            ends.append(before + np.asarray(size, np.int64))
            before += len(section.encode())
        cuts = sources[np.concatenate(ends).astype(np.int64)]
        return np.concatenate(ids), cuts[:-1], cuts[1:]


@lru_cache(1)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    edges = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(rows), kind))


def _encode(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        end = coder.pieces.eos_id()
        for batch in slices(batches):
            ids, starts, ends, decoded = [], [], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found, start, stop = coder.encode(text)
                size = len(text.encode())
                ids.append(np.append(found, np.int32(end)))
                starts.append(np.append(start, size))
                ends.append(np.append(stop, size))
                decoded.append(coder.decoder.decode(ids[-1].tolist()))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("mark"), _lists(ids, pa.int32()), _lists(starts, pa.int64()),
                 _lists(ends, pa.int64()), pa.array(decoded, pa.string())],
                ["doc_id", "mark", "ids", "starts", "ends", "decoded"])
    return scan


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encodes and decodes every text of ``docs`` with the SentencePiece model in the file ``model``.

    Returns one row per row of ``docs``, repeated rows too: ``doc_id``, ``mark`` (a hash of the text), ``ids``
    (the pieces' ids and the end id), ``starts`` and ``ends`` (the text's UTF-8 bytes from ``start`` to before
    ``end`` are a piece's source) and ``decoded`` (the text that the ids give back). A space that the model
    puts before a text has an empty source, so has the end id. A null text is an empty one, which has the
    end id only. The file is read where Spark's driver runs. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    with open(model, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_mark().alias("mark"), "text").mapInArrow(
        _encode(shared), f"doc_id {id_type}, mark long, ids array<int>, starts array<long>, ends array<long>, decoded string")
