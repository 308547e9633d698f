"""Exact subword encoding of whole texts with reuse of what was encoded before.

Texts are cut into chunks where a rolling hash of the content says so, so a passage that many
documents share is cut alike in each and encoded once per worker. A cut may fall inside a word; the
text between the last safe boundary before it and the first safe one after it is then encoded anew,
which makes the ids agree exactly with an encoding of the whole text. A boundary is safe before white
space that follows anything else: these tokenizers never join the two sides.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import table

if TYPE_CHECKING:
    import tiktoken

#: White space as the tokenizers' patterns see it (Unicode's White_Space property).
SPACE = r"\t-\r \x85\xa0  -     　"
#: Words with the white space before them. A stop or comma after a letter starts a piece of its own.
_PIECES = re.compile(rf"[{SPACE}]*[^\W\d_]++(?=[.,])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_SAFE = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_LAST_SAFE = re.compile(f".*(?<=[^{SPACE}])(?=[{SPACE}])", re.DOTALL)
#: A cut follows a window of 16 characters whose hash ends in 9 zero bits: about every 512 characters.
CUT_BITS = 9
#: Cached pieces, and characters in cached chunks, after which a cache starts anew.
PIECES_KEPT, CHARACTERS_KEPT = 200_000, 5_000_000
#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters up to which a text is split by that pattern at once; the search may give up on longer runs of white space.
SPLIT_AT_ONCE = 100_000


def content_cuts(text: str) -> list[int]:
    """Where the content's rolling hash cuts a text; shared passages are cut at the same places."""
    rolled = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    for width, factor in ((1, 0x85EBCA6B), (2, 0xC2B2AE35), (4, 0x27D4EB2F), (8, 0x165667B1)):
        if len(rolled) <= width:
            return []
        rolled = rolled[:-width] * np.uint32(factor) + rolled[width:]
    return (np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 16).tolist()


def ranked_encoding(definition: str) -> tiktoken.Encoding | None:
    """The tokenizer as ranks of byte strings, which encode several times faster.

    This needs a plain byte-level BPE whose tokens are numbered in the order of their merges; others give None.
    """
    parts = json.loads(definition)
    model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
    if (parts["normalizer"] or parts["post_processor"] or model.get("type") != "BPE" or (parts["decoder"] or {}).get("type") != "ByteLevel"
            or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True)
            or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
        return None
    special = {t["content"]: t["id"] for t in added}
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if len(merged) + 256 != len(vocabulary) or any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
        return None
    import tiktoken

    # The vocabulary writes each byte as a printable character.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes whole texts with one tokenizer, as `encode(text, add_special_tokens=False)` does."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._ranked = ranked_encoding(definition)
        self._pieces: dict[str, bytes] = {}
        self._chunks: dict[str, tuple[str, bytes, str]] = {}
        self._kept = 0

    def _encoded(self, texts: list[str]) -> list[bytes]:
        """Ids (little-endian, 4 bytes each) of texts that start and end at safe boundaries."""
        if self._ranked is None:
            return self._by_pieces(texts)
        return [
            self._by_pieces([t])[0] if len(t) > SPLIT_AT_ONCE else array("I", self._ranked.encode(t, allowed_special="all")).tobytes()
            for t in texts]

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        """As `_encoded`, for any of these tokenizers: each different piece is encoded once."""
        split = [_PIECES.findall(t) for t in texts]
        if len(self._pieces) > PIECES_KEPT:
            self._pieces = {}
        known = self._pieces
        new = list(set().union(*split).difference(known))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[piece] = array("I", found.ids).tobytes()
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of whole texts, 4 bytes each, little-endian; none for a null text."""
        if self._kept > CHARACTERS_KEPT:
            self._chunks, self._kept = {}, 0
        plans, fresh = [], {}
        for text in texts:
            text = text or ""
            cuts, parts, open_text = content_cuts(text), [], ""
            for start, stop in zip([0, *cuts], [*cuts, len(text)], strict=True):
                chunk = text[start:stop]
                if chunk not in self._chunks and chunk not in fresh:
                    first, last = _SAFE.search(chunk), _LAST_SAFE.match(chunk)
                    fresh[chunk] = first and (chunk[: first.start()], chunk[first.start() : last.end()], chunk[last.end() :])
                if found := self._chunks.get(chunk) or fresh.get(chunk):
                    parts += [(open_text + found[0], None), (None, chunk)]
                    open_text = found[2]
                else:  # no safe boundary in it: it stays open
                    open_text += chunk
            plans.append([*parts, (open_text, None)])
        cut = {chunk: found for chunk, found in fresh.items() if found}
        for (chunk, (head, _, tail)), ids in zip(cut.items(), self._encoded([middle for _, middle, _ in cut.values()]), strict=True):
            self._chunks[chunk] = head, ids, tail
            self._kept += len(chunk)
        joins = iter(self._encoded([join for parts in plans for join, _ in parts if join is not None]))
        return [b"".join(next(joins) if chunk is None else self._chunks[chunk][1] for _, chunk in parts) for parts in plans]

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        numbers = array("I", ids).tolist()
        return self._ranked.decode(numbers) if self._ranked else self.tokenizer.decode(numbers, skip_special_tokens=False)


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This process's encoder for a tokenizer definition; its caches serve all later tasks."""
    if definition not in _encoders:
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in `folder`, which defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded_texts(docs: DataFrame, definition: str, key: str = "doc_id") -> DataFrame:
    """(key, ids, decoded): every text's token ids and the text that they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = tool.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(ids, pa.binary()), pa.array(map(tool.decode, ids), pa.string())], [key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(run, f"`{key}` {kind}, ids binary, decoded string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit numbers) and
    decoded_sha256, one row per row of the table. A null text has no tokens.
    """
    rows = encoded_texts(table(spark, data_dir, "documents"), tokenizer_file(tokenizer, folder))
    return rows.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
