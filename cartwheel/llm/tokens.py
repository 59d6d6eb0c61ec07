"""Token ids and token counts of whole texts, however long.

``open_encoder`` reads a vocabulary file: ``.json`` files of the tokenizers
library and ``.model`` files of sentencepiece.  Its ids are those of the
library, special strings inside texts included.  A plain byte-level BPE file
runs on tiktoken's engine, which gives the same ids several times faster;
every other file, and every text that holds a special string, goes through
the library that owns the file.

A text over ``CHUNK_CHARS`` characters is encoded in overlapping chunks, so
memory stays bounded by the chunk.  Neighbouring chunks are spliced inside
their overlap, at a place where white space follows another character, both
encodings have a token boundary, and both go on with the same tokens.  No
token of the accepted vocabularies crosses such a place, which makes it
stable: the text before it can't change the tokens after it.  If an overlap
has no such place, it is widened, up to the rest of the text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import default_tokenizer, read_documents

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 512
AGREEING_TOKENS = 4
TOKEN_LIMIT = 1024
# The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _chars_before(text: str) -> np.ndarray:
    """For each byte position of ``text``, the characters that begin before it."""
    raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    return np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])


class LibraryEncoder:
    """A ``.json`` file run by the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        # Without a pre-tokenizer, merges may run across white space.
        self.splits_at_space = self._tokenizer.pre_tokenizer is not None

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where each token starts and ends in ``text``."""
        found = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
        return np.array(found.ids, dtype="<u4"), offsets[:, 0], offsets[:, 1]


class ByteLevelEncoder(LibraryEncoder):
    """A plain byte-level BPE ``.json`` file, run by tiktoken's engine."""

    def __init__(self, path: str, ranks: dict[bytes, int], special: list[str]):
        import tiktoken

        super().__init__(path)
        self._special = special
        self._engine = tiktoken.Encoding(
            path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._byte_lengths = np.zeros(self.vocabulary_size, dtype=np.int64)
        for token, rank in ranks.items():
            self._byte_lengths[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self._special):
            return super().ids(text)
        return np.array(self._engine.encode_ordinary(text), dtype="<u4")

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if any(s in text for s in self._special):
            return super().spans(text)
        ids, chars = self.ids(text), _chars_before(text)
        ends = np.cumsum(self._byte_lengths[ids])
        return ids, chars[ends - self._byte_lengths[ids]], chars[ends]


class SentencePieceEncoder:
    """A ``.model`` file run by sentencepiece."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.vocabulary_size = self._model.get_piece_size()
        pieces = (self._model.id_to_piece(i) for i in range(self.vocabulary_size))
        self.splits_at_space = not any("▁" in p.lstrip("▁") for p in pieces)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), dtype="<u4")

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = self._model.encode(text, return_type="proto").pieces
        table = np.array([(p.id, p.begin, p.end) for p in pieces], dtype=np.int64).reshape(-1, 3)
        chars = _chars_before(text)
        return table[:, 0].astype("<u4"), chars[table[:, 1]], chars[table[:, 2]]


Encoder = LibraryEncoder | SentencePieceEncoder


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level files:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _byte_level_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes to ids if ``spec`` is byte-level BPE whose ids follow its merges."""
    model, splitter = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and spec.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
    )
    if not plain:
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"].get(a + b) for a, b in merges]
    if merged != list(range(256, 256 + len(merges))):
        return None
    symbols = _byte_symbols()
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(symbols[c] for c in t): i for t, i in model["vocab"].items() if t not in special}


@lru_cache(maxsize=4)
def open_encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, opened once in each Python process."""
    if path.endswith(".model"):
        return SentencePieceEncoder(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = _byte_level_ranks(spec)
    if ranks is None:
        return LibraryEncoder(path)
    return ByteLevelEncoder(path, ranks, [t["content"] for t in spec.get("added_tokens", [])])


def _splice(text: str, at: int, left, right) -> tuple[int, int] | None:
    """How many tokens to keep of ``left``, and to skip of ``right``.

    Both are (ids, starts, ends) in positions of ``text``; ``right`` starts at
    ``at``.  None if their overlap has no stable common boundary.
    """
    for place in range(at + 1, min(int(left[2][-1]) if len(left[2]) else at, len(text) - 1)):
        if text[place] not in " \n" or text[place - 1].isspace():
            continue
        i, j = np.searchsorted(left[1], place), np.searchsorted(right[1], place)
        if (i and left[2][i - 1] > place) or (j and right[2][j - 1] > place):
            continue
        after = left[0][i : i + AGREEING_TOKENS]
        if len(after) == AGREEING_TOKENS and np.array_equal(after, right[0][j : j + AGREEING_TOKENS]):
            return int(i), int(j)
    return None


def encode_whole(
    encoder: Encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> np.ndarray:
    """Ids of the whole text, the same as from one call, chunk by chunk."""
    if len(text) <= chunk + overlap or not encoder.splits_at_space:
        return encoder.ids(text)
    parts, begin, skip = [], 0, 0
    while True:
        width = overlap
        while True:
            end = begin + chunk + width
            ids, starts, ends = encoder.spans(text[begin:end])
            if end >= len(text):
                parts.append(ids[skip:])
                return np.concatenate(parts)
            left = (ids, starts + begin, ends + begin)
            at = begin + chunk
            ids_r, starts_r, ends_r = encoder.spans(text[at:end])
            found = _splice(text, at, left, (ids_r, starts_r + at, ends_r + at))
            if found:
                break
            width *= 4
        parts.append(ids[skip : found[0]])
        begin, skip = at, found[1]


def token_counts(
    docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has over ``limit`` tokens.

    One row per input row, repeated rows included; a null text counts as
    empty, with no bytes and no tokens.  Other columns are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = open_encoder(tokenizer)
        for batch in batches:
            batch["n_tokens"] = [len(encode_whole(encoder, t)) for t in batch.pop("text")]
            yield batch

    texts = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(texts).cast("long").alias("n_bytes"), texts.alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInPandas(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(read_documents(spark, data_dir), tokenizer or default_tokenizer())
