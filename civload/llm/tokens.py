"""Byte-level BPE encoding and decoding with a rank file.

The split pattern cuts a text into matches and every match is encoded on its own. Long texts are
first cut where a match must end anyway, so the pattern never runs over megabytes at once:

* a cut between a character that is not white space and white space after it is always the end
  of a match, because no match goes on from other characters into white space;
* a long run of white space is one match by itself, except that its last character goes with what
  follows when something follows.

The driver reads the rank file (under 1 MB) and broadcasts it; executors need no copy.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, as the split pattern's \s has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{4096,}}")
_MATCH_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
CHUNK_CHARS = 65_536


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text at ends of matches: (piece, whether it is a single match of white space)."""
    at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield from ((piece, False) for piece in _plain_chunks(text[at:run.start()], size))
        yield text[run.start():end], True
        at = end
    yield from ((piece, False) for piece in _plain_chunks(text[at:], size))


def _plain_chunks(text: str, size: int) -> Iterator[str]:
    at = 0
    while len(text) - at > size:
        cut = _MATCH_END.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    if at < len(text):
        yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) <= 4096:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece, is_space in safe_chunks(text):
        ids += encoding._encode_single_piece(piece) if is_space else encoding.encode_ordinary(piece)
    return ids


class ByteBpe:
    """Column functions that encode texts and decode ids by one rank file."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            ranks = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            return pa.array([encode_text(encoding, t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            return pa.array([None if x is None else encoding.decode_bytes(x) for x in ids.to_pylist()], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Ids of the whole text (array<int>); a null or empty text has none. Strings that name
        special tokens are ordinary text."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The exact bytes that the ids stand for; null for null. Ids cut from a longer list may
        end inside a character, so the result is binary."""
        return self._decode(ids)


def default_rank_file() -> str:
    """The 50,256-token rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes."""
    bpe = ByteBpe(spark, rank_file or default_rank_file())
    encoded = read_table(spark, root, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))
