"""Counts tokens exactly, also in texts too long to encode at once.

A long text is encoded in chunks that overlap. Where two neighbouring chunks both begin a word at
the same character, the tokens from there on are the same, so the first chunk's tokens up to that
point and the second one's from there on are those of the whole text.

Why such a boundary is safe: the tokenizer splits text into words from left to right, looking only
ahead, and merges tokens only within words. The left chunk is right up to its last few characters
(``MARGIN``), where the cut could change how a word or special string is read. So if it begins a
word there, the whole text does too, and what follows depends only on the text that follows. If an
overlap holds no common word start, as within one endless word, the next chunk begins earlier and
ends later, until it does.

Short texts need no splicing. They are counted by the stretches between spaces, which the tokenizer
reads independently, so that a stretch met before is not encoded again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a chunk, of two chunks' overlap, and at a chunk's end whose words are not trusted.
CHUNK, OVERLAP, MARGIN = 1 << 16, 1 << 10, 64
#: Stretches whose counts a worker remembers at most.
REMEMBERED = 500_000


@lru_cache(maxsize=4)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer defined by a JSON text, built once for each Python worker."""
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


def word_starts(encoding, offset: int) -> dict[int, int]:
    """Where in the text each word of a chunk begins, with the number of tokens before it."""
    starts, before = {}, None
    for i, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != before:
            starts.setdefault(start + offset, i)
            before = word
    return starts


def count_long(text: str, model: Tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, from overlapping chunks spliced at common word starts."""
    left = model.encode(text[:chunk], add_special_tokens=False)
    end, known, total = chunk, word_starts(left, 0), 0  # the left chunk's end, its words, tokens before `begun`
    begun, count = 0, len(left.ids)  # tokens of the left chunk that the splice before it dropped; all its tokens
    while end < len(text):
        shared = overlap
        while True:
            begin = max(0, end - shared)
            # A wider overlap also reaches further ahead, so that each chunk brings new text.
            right_end = end + max(chunk, shared)
            right = model.encode(text[begin:right_end], add_special_tokens=False)
            words = word_starts(right, begin)
            common = [x for x in words if x in known and known[x] >= begun and x <= end - MARGIN and (x > begin or not begin)]
            if common:
                at = max(common)
                break
            if not begin:
                return len(model.encode(text, add_special_tokens=False).ids)
            shared *= 4
        total += known[at] - begun
        end, known, begun, count = right_end, words, words[at], len(right.ids)
    return total + count - begun


class ShortTexts:
    """Counts tokens of short texts and remembers those of the stretches between spaces that return.

    Most stretches never do. What is new in a text is encoded together, which costs less than one by
    one, and a stretch is encoded by itself and remembered only when it comes up again.
    """

    def __init__(self, model: Tokenizer):
        self.model, self.counts, self.met = model, {}, set()

    def tokens(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        counts, met = self.counts, self.met
        split = [x.replace("\n", " ").split(" ") for x in texts]
        new = [[x for x in words if x not in counts] for words in split]
        times = Counter(chain.from_iterable(new))
        again = [x for x, n in times.items() if n > 1 or hash(x) in met]
        counts.update(zip(again, self.tokens(again)))
        met.update(map(hash, times))
        rest = self.tokens([" ".join([x for x in words if x not in counts]) for words in new])
        totals = [n + sum(filter(None, map(counts.get, words))) for n, words in zip(rest, split)]
        if len(counts) > REMEMBERED:  # the older half goes
            self.counts = dict(islice(counts.items(), len(counts) // 2, None))
        if len(met) > 2 * REMEMBERED:
            met.clear()
        return totals


@lru_cache(maxsize=2)
def short_texts(definition: str) -> ShortTexts:
    """Kept by each Python worker from one task to the next."""
    return ShortTexts(tokenizer(definition))


def count_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Each row, whole in the column ``document``, with the number of ``tokens`` of its text.

    ``path`` names the tokenizer's JSON file on the driver, which sends it to the tasks. No begin, end
    or padding tokens are added; special strings within a text count as the tokenizer reads them. A
    null or empty text has no tokens.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.struct("*").alias("document"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, short_ones = tokenizer(definition.value), short_texts(definition.value)
        for batch in batches:
            texts = [x or "" for x in batch.column("document").field(text_col).cast(pa.string()).to_pylist()]
            counts = [0] * len(texts)
            short = [i for i, x in enumerate(texts) if len(x) <= CHUNK]
            for at in range(0, len(short), 512):
                part = short[at:at + 512]
                for i, tokens in zip(part, short_ones.count([texts[i] for i in part])):
                    counts[i] = tokens
            for i, text in enumerate(texts):
                if len(text) > CHUNK:
                    counts[i] = count_long(text, model)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(counts, pa.int64())], ["document", "tokens"])

    return rows.mapInArrow(count, rows.select("document", F.lit(0).cast("long").alias("tokens")).schema)
