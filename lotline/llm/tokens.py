"""Byte-level BPE tokens of whole texts, and their attribution to sections.

Most words of a corpus repeat, so a task encodes each distinct word once with
the tokenizer's own model and copies the ids. This gives the ids of encoding
the whole text: the tokenizer never joins characters across the places where
the texts are cut. Added tokens, such as the mark for the end of a text, are
cut out first and have one id each.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotline.llm.text import by_volume, raw_bytes, utf8

# The pattern by which byte-level BPE vocabularies of this kind split texts.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CACHED_WORDS = 400_000
VOLUME = 20 << 20  # bytes of text encoded at a time


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder:
    """Encodes text arrays word by word, remembering words between batches."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.model, self.chars = tokenizer.model, byte_characters()
        self.space = self.chars[32]
        self.pieces = regex.compile(PATTERN).findall
        self.cut = regex.compile(r"(?<=\S)(?= \S)").split
        self.known: dict[str, bytes] = {}
        self.whole: dict[str, bytes] = {}
        added = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items()}
        self.added = {t: np.array([k], np.uint32).tobytes() for t, k in added.items()}
        self.marks = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        size = np.zeros(1 + max(tokenizer.get_vocab().values()), np.int64)
        for token, k in tokenizer.get_vocab().items():
            size[k] = len(token.encode() if token in added else token)
        self.n_bytes = size  # of the text that each id stands for

    def ids(self, text: str) -> bytes:
        """Ids of a word with what clings to it."""
        return b"".join([self.known.get(p) or self.piece(p) for p in self.pieces(text)])

    def word(self, text: str) -> bytes:
        """Ids of a word after a space. Letters alone are one piece; other
        frequent words are not cut into pieces again."""
        if text.isascii() and text.isalpha():
            text = " " + text
            return self.known.get(text) or self.piece(text)
        ids = self.whole.get(text)
        if ids is None:
            ids = self.ids(" " + text)
            if len(self.whole) < CACHED_WORDS:
                self.whole[text] = ids
        return ids

    def piece(self, text: str) -> bytes:
        if text.isascii() and text.isprintable():
            letters = text.replace(" ", self.space)
        else:
            letters = text.encode().decode("latin-1").translate(self.chars)
        ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        if len(self.known) < CACHED_WORDS:  # frequent words come early
            self.known[text] = ids
        return ids

    def parts(self, text: str) -> list[bytes]:
        """Ids of a text's words and added tokens."""
        pieces = re.split(f"({self.marks})", text) if self.marks else [text]
        return [ids for k, p in enumerate(pieces) if p
                for ids in ([self.added[p]] if k % 2 else map(self.ids, self.cut(p)))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row, and the n + 1 bounds of the texts in it."""
        # A text may be cut before a space between two other characters. Texts
        # with runs of white space or added tokens are cut by slower expressions.
        odd = pc.match_substring_regex(texts, f"{SPACE} | {SPACE}").to_numpy(zero_copy_only=False)
        for mark in self.added:
            odd = odd | pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        parts = plain.flatten()
        count = np.zeros(len(texts), np.int64)
        count[~odd] = pc.list_value_length(plain).to_numpy(zero_copy_only=False)
        words = pc.dictionary_encode(parts)
        index = words.indices.to_numpy().astype(np.int32)
        encoded = list(map(self.word, words.dictionary.to_pylist()))
        first = np.cumsum(count[~odd]) - count[~odd]  # words without a space before them
        begins = [self.ids(w) for w in parts.take(pa.array(first)).to_pylist()]
        index[first] = len(encoded) + np.arange(len(first))
        encoded += begins
        if odd.any():
            extra = [self.parts(t) for t in texts.filter(pa.array(odd)).to_pylist()]
            count[odd] = [len(x) for x in extra]
            where = np.repeat(odd, count)
            merged = np.empty(len(where), np.int32)
            merged[~where] = index
            merged[where] = len(encoded) + np.arange(where.sum())
            index = merged
            encoded += [w for x in extra for w in x]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), np.uint32)
        start = np.cumsum(size) - size
        ids = [np.zeros(0, np.uint32)]
        for at in range(0, len(index), 100_000):  # copied in stretches that fit a processor's cache
            part = index[at:at + 100_000]
            n = size[part]
            ends = np.cumsum(n)
            ids.append(flat[np.repeat(start[part] - ends + n, n) + np.arange(ends[-1])])
        ends = np.concatenate([[0], np.cumsum(size[index])])
        return np.concatenate(ids), ends[np.concatenate([[0], np.cumsum(count)])]


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON, read once where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def section_token_counts(docs: DataFrame, vocabulary: str, fields: tuple[str, ...] = ("text",)) -> DataFrame:
    """``doc_id, field, section, n_bytes, n_tokens``: tokens that each line of each field takes.

    The fields are joined by line breaks and encoded once, as training reads
    them. A section is a line with its line break; a field's lines count from
    0. A token belongs to the section that holds its first byte, so a
    document's counts add up to its tokens. Missing fields count as empty, an
    empty last field has no section, and repeated rows repeat their sections.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for b in by_volume(batches, "whole", VOLUME):
            texts = utf8(b, "whole")
            data, bounds = raw_bytes(texts)
            starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 10) + 1]))
            starts = starts[starts < len(data)]
            if not len(starts):
                continue
            size = enc.n_bytes[enc.encode(texts)[0]]
            owner = np.searchsorted(starts, np.cumsum(size) - size, "right") - 1
            doc = np.searchsorted(bounds, starts, "right") - 1
            width = b.column("widths").flatten().to_numpy().astype(np.int64)
            field = np.searchsorted(np.cumsum(width) - width, starts, "right") - 1
            first = np.flatnonzero(np.diff(field, prepend=-1))
            run = np.diff(np.append(first, len(field)))
            yield pa.record_batch({
                "doc_id": b.column("doc_id").take(pa.array(doc)), "field": (field % len(fields)).astype(np.int32),
                "section": np.arange(len(field)) - np.repeat(first, run),
                "n_bytes": np.diff(np.append(starts, len(data))), "n_tokens": np.bincount(owner, minlength=len(starts))})

    texts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    widths = [F.octet_length(t) + int(k < len(fields) - 1) for k, t in enumerate(texts)]
    names = F.array(*map(F.lit, fields))
    return (docs.select("doc_id", F.concat_ws("\n", *texts).alias("whole"), F.array(*widths).alias("widths"))
            .mapInArrow(count, "doc_id long, field int, section long, n_bytes long, n_tokens long")
            .withColumn("field", F.get(names, "field")))
