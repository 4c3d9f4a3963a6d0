"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

A word's parts are kept as one contiguous array of boundaries beside an array
of the merge ranks of adjacent parts.  Each step scans for the smallest rank,
deletes that boundary and refreshes the two neighbouring ranks.  That is fast
for short words; words beyond ``LONG_WORD`` parts use a heap of the same ranks,
so one endless word does not take quadratic time.
"""

from __future__ import annotations

import heapq
import itertools
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import corpus

LONG_WORD = 400
#: Encoded words kept by each Python worker, in two halves; the older half goes when both are full.
CACHED_WORDS = 800_000
#: Encoded words kept when a task ends.
KEPT_WORDS = 100_000
NO_RANK = 1 << 40
WORD_END = "</w>"
SCHEMA = "doc_id bigint, token_ids binary, decoded string"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Vocabulary, merge ranks and special tokens of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
              for m in content["model"]["merges"]]
    return {
        "ids": content["model"]["vocab"],
        "ranks": {pair: rank for rank, pair in enumerate(merges)},
        "special": {t["content"]: t["id"] for t in content["added_tokens"]},
    }


class Encoder:
    """Encodes texts as lower-cased words, each ending in a word-end mark."""

    def __init__(self, vocabulary: dict) -> None:
        self.ids, self.ranks = vocabulary["ids"], vocabulary["ranks"]
        self.special = vocabulary["special"]
        self.letters = byte_letters()
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        # Contractions, runs of letters, single digits, runs of anything else.
        self.words = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        self.spaces = regex.compile(r"\p{White_Space}+")
        # str.split() also splits at these four, which are not white space in Unicode.
        self.separators = regex.compile("[\x1c-\x1f]")
        self.cache: dict[str, tuple[bytes, str]] = {}
        self.older: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[str]:
        """The tokens of one word."""
        text = "".join(map(self.letters.__getitem__, word.encode())) + WORD_END
        size = len(text) - len(WORD_END)
        bounds = [*range(size), len(text)]
        if size > LONG_WORD:
            return self._merge_long(text, bounds)
        find = self.ranks.get
        adjacent = [find(pair, NO_RANK) for pair in zip(text[:size - 1], [*text[1:size - 1], text[size - 1:]])]
        while adjacent and (least := min(adjacent)) != NO_RANK:
            at = adjacent.index(least)
            del bounds[at + 1], adjacent[at]
            low, high = bounds[at], bounds[at + 1]
            merged = text[low:high]
            if at < len(adjacent):
                adjacent[at] = find((merged, text[high:bounds[at + 2]]), NO_RANK)
            if at:
                adjacent[at - 1] = find((text[bounds[at - 1]:low], merged), NO_RANK)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def _merge_long(self, text: str, bounds: list[int]) -> list[str]:
        """The same merges in the same order, with the ranks in a heap."""
        size = len(bounds) - 1
        ends, before = bounds[1:], [*range(-1, size - 1)]
        after = [*range(1, size + 1)]
        alive = [True] * size
        waiting: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j < size:
                rank = self.ranks.get((text[bounds[i]:ends[i]], text[bounds[j]:ends[j]]))
                if rank is not None:
                    heapq.heappush(waiting, (rank, i, ends[i], ends[j]))

        for i in range(size - 1):
            offer(i)
        while waiting:
            _, i, end, last = heapq.heappop(waiting)
            j = after[i]
            if not alive[i] or ends[i] != end or j >= size or ends[j] != last:
                continue  # one of the two parts has changed since
            alive[j], ends[i], after[i] = False, last, after[j]
            if after[i] < size:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [text[bounds[i]:ends[i]] for i in range(size) if alive[i]]

    def forget(self) -> None:
        """Keep only the words met first, which are the common ones: Spark uses a worker again for other tasks."""
        self.older, self.cache = {}, dict(itertools.islice((self.older or self.cache).items(), KEPT_WORDS))

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """Token ids and tokens of a run without white space."""
        tokens = [t for word in self.words.findall(chunk) for t in self.merge(word)]
        return b"".join(self.ids[t].to_bytes(4, "little") for t in tokens), " ".join(tokens)

    def encode(self, text: str) -> tuple[bytes, str]:
        """The token ids as little-endian 32-bit integers, and the decoded text."""
        pieces = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
        ids: list[bytes] = []
        decoded: list[str] = []
        cache = self.cache
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece].to_bytes(4, "little"))
                decoded.append(piece)
                continue
            # Lower-case letter by letter: a word's last sigma is no exception.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            chunks = (filter(None, self.spaces.split(piece)) if self.separators.search(piece)
                      else piece.split())
            for chunk in chunks:
                found = cache.get(chunk)
                if found is None:
                    found = self.older.get(chunk) or self._chunk(chunk)
                    if len(chunk) <= 64:
                        if len(cache) >= CACHED_WORDS // 2:
                            self.older, self.cache = cache, {}
                            cache = self.cache
                        cache[chunk] = found
                ids.append(found[0])
                decoded.append(found[1])
        return b"".join(ids), " ".join(decoded)


_encoders: dict[str, Encoder] = {}


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's token ids and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``token_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (tokens joined by spaces, word-end marks included).  A null or
    empty text has no tokens and decodes to an empty string; repeated rows are
    each encoded.  No row is moved between tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = Encoder(shared.value)
        encoder = _encoders[tokenizer_file]
        try:
            for block in corpus.blocks(batches):
                results = [*map(encoder.encode, block.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array([r[0] for r in results], pa.binary()),
                     pa.array([r[1] for r in results], pa.string())], ["doc_id", "token_ids", "decoded"])
        finally:
            encoder.forget()

    return corpus.texts(docs).mapInArrow(encode, SCHEMA)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and checksums of the token ids and decoded text per document."""
    return encode_texts(docs, tokenizer_file).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
