"""Encodes and decodes text with a SentencePiece model, on the faster ``tokenizers`` library.

The model file is a protocol buffer. Its pieces, scores and settings are read here and rebuilt as a
``Tokenizer``: the normaliser with its character map, the mark "▁" for spaces, the merges or unigram
scores, and byte tokens for characters that no piece covers.

No piece goes on after a word's end, so texts are encoded word by word and each distinct word only
once. The SentencePiece library encodes every distinct word too: where the two differ, its ids are
kept and the text is marked.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"
#: Kinds of pieces, and of models, by their numbers in the file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: A word with the spaces before it, and a single one that ends the text. The mark itself is read as a space.
WORDS = re.compile(rf"[ {SPACE}]+[^ {SPACE}]+(?:[ {SPACE}]\Z)?|[ {SPACE}]+")
#: Words that a worker remembers at most.
REMEMBERED = 300_000


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) pairs of a protocol buffer message; nested messages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at:at + size]
            at += size


def parse_model(data: bytes) -> dict:
    """The pieces as (text, score, kind) and the settings that encoding depends on, with their defaults."""
    model = {"pieces": [], "type": UNIGRAM, "byte_fallback": False, "charsmap": b"", "dummy_prefix": True, "remove_spaces": True}
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            model["pieces"].append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
            model |= {"type": trainer.get(3, UNIGRAM), "byte_fallback": bool(trainer.get(35, 0))}
        elif number == 3:
            own = dict(fields(value))
            model |= {"charsmap": own.get(2, b""), "dummy_prefix": bool(own.get(3, 1)), "remove_spaces": bool(own.get(4, 1))}
    return model


def build(data: bytes) -> Tokenizer:
    """A ``Tokenizer`` that encodes as the SentencePiece model does."""
    parsed = parse_model(data)
    pieces = parsed["pieces"]
    ids = {text: i for i, (text, _, _) in enumerate(pieces)}
    unknown = next(i for i, x in enumerate(pieces) if x[2] == UNKNOWN)
    if parsed["type"] == UNIGRAM:
        made = Tokenizer(models.Unigram([(text, score) for text, score, _ in pieces], unknown, parsed["byte_fallback"]))
    elif parsed["type"] == BPE:
        # Two pieces merge if the result is a piece; better scores merge first.
        usable = {text: score for text, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        merges = sorted((-score, i, text[:i], text[i:]) for text, score in usable.items() for i in range(1, len(text)) if text[:i] in usable and text[i:] in usable)
        made = Tokenizer(models.BPE(ids, [x[2:] for x in merges], unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=parsed["byte_fallback"]))
    else:
        raise ValueError(f"model type {parsed['type']} is not supported")
    steps = [normalizers.Precompiled(parsed["charsmap"])] if parsed["charsmap"] else []
    if parsed["remove_spaces"]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if parsed["dummy_prefix"] else []
    made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in text.lstrip(SPACE) for text, _, _ in pieces):
        # No piece goes on after a word's end, so words can be encoded one by one and remembered.
        made.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
    made.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *[decoders.Strip(" ", 1, 0)] * parsed["dummy_prefix"]])
    return made


class Encoder:
    """Encodes texts with both libraries' form of a model, and remembers the words."""

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"  # batches are encoded by several threads
        self.made, self.checked = build(data), SentencePieceProcessor(model_proto=data)
        self.parsed = parse_model(data)
        self.by_word = self.made.pre_tokenizer is not None and self.parsed["dummy_prefix"]
        self.plain = not self.parsed["charsmap"] and not self.parsed["remove_spaces"]
        self.known: dict[str, bytes] = {}  # each word's ids, as 32-bit numbers
        self.differ: set[str] = set()  # words that the libraries encode differently
        self.lossy: set[str] = set()  # words that don't decode to themselves

    def words(self, text: str) -> list[str]:
        """The text's words, each with the spaces before it; the first has one more, as the model adds it."""
        if not self.by_word or not self.plain:
            return [f" {text}"] if text else []
        return WORDS.findall(f" {text}") if text else []

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool, bool]]:
        """For each text its ids, whether both libraries agree on them, and whether they decode to it."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.words(x) for x in texts]
        new = list({x for words in split for x in words if x not in self.known})
        bare = [x[1:] for x in new]  # the model adds the first space again
        own, true = self.made.encode_batch_fast(bare, add_special_tokens=False), self.checked.encode(bare, num_threads=1)
        self.known.update((x, np.array(ids, np.int32).tobytes()) for x, ids in zip(new, true))
        self.differ.update(x for x, a, ids in zip(new, own, true) if a.ids != ids)
        # All new words are decoded at once. Only if that loses something, each one is looked at.
        whole = self.made.decode([x for ids in true for x in ids], skip_special_tokens=False)
        if not self.by_word or f" {whole}" != "".join(new):
            decoded = self.made.decode_batch(true, skip_special_tokens=False)
            self.lossy.update(x for x, text, back in zip(new, bare, decoded) if x[0] != " " or text != back)
        out = []
        for words in split:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
            out.append((ids, self.differ.isdisjoint(words), self.lossy.isdisjoint(words)))
        return out


@lru_cache(maxsize=2)
def encoder(data: bytes) -> Encoder:
    """Built once for each Python worker."""
    return Encoder(data)


def encode(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Each row, whole in the column ``document``, with the ``ids`` of its text.

    ``parity`` tells whether both libraries gave the same ids, and ``round_trip`` whether the ids
    decode to the text again. ``path`` names the model file on the driver, which sends it to the
    tasks. A null or empty text has no ids.
    """
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.struct("*").alias("document"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = part.column("document").field(text_col).cast(pa.string()).to_pylist()
                ids, parity, same = zip(*own.encode([x or "" for x in texts]))
                columns = [part.column("document"), pa.array(list(ids), pa.list_(pa.int32())), pa.array(parity), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["document", "ids", "parity", "round_trip"])

    return rows.mapInArrow(scan, rows.select("document", F.array(F.lit(0)).alias("ids"), F.lit(True).alias("parity"), F.lit(True).alias("round_trip")).schema)


def decode(encoded: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text of a column of ids; null for null."""
    with open(path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda x: None if x is None else encoder(model.value).made.decode(x.tolist(), skip_special_tokens=False))

    return encoded.withColumn("decoded", text(ids_col))
