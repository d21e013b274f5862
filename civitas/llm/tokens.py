"""Byte-level BPE: texts to token ids and back, exactly.

The vocabulary is a local rank file (one base64 token and its rank a line).
It is read where the job is planned and travels to the tasks as a broadcast
of its own fixed size, so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# How texts are split before merging; matches never reach across this split.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# A single space between two visible characters always starts a new match of
# the split pattern, so the text can be cut in front of it without changing
# a token.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
PART_CHARS = 1 << 16


class BytePairCoder:
    """Encodes and decodes with one rank file; made once in each task process."""

    def __init__(self, spark: SparkSession, rank_file: str, split_pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            self._ranks = spark.sparkContext.broadcast(lines.read())
        self._pattern = split_pattern

    def encode(self, text: Column) -> Column:
        """Token ids (``array<int>``) of a text column; a NULL text counts as empty."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = _encoding(ranks.value, pattern)
            for texts in batches:
                found = [encode_text(coder, t.as_py() or "") for t in texts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

        return token_ids(text)

    def decode(self, ids: Column) -> Column:
        """Raw bytes of a column of token ids; cast to string where they are known to be whole texts."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("binary")
        def raw_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            coder = _encoding(ranks.value, pattern)
            for rows in batches:
                yield pa.array([None if ids is None else coder.decode_bytes(ids.tolist()) for ids in _id_lists(rows)],
                               pa.binary())

        return raw_bytes(ids)


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def text_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text where the split pattern starts a match in any case.

    A stretch without such a place stays whole, however long it is.
    """
    start = 0
    while len(text) - start > part_chars and (cut := _SAFE_CUT.search(text, start + part_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(coder: tiktoken.Encoding, text: str, part_chars: int = PART_CHARS) -> np.ndarray:
    parts = [np.asarray(coder.encode_to_numpy(part, disallowed_special=()), dtype=np.int32)
             for part in text_parts(text, part_chars)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _id_lists(rows: pa.ListArray) -> Iterator[np.ndarray | None]:
    """Each row's ids, None for NULL rows."""
    ids, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    for row, known in enumerate(rows.is_valid().to_pylist()):
        yield ids[ends[row]:ends[row + 1]] if known else None


@F.arrow_udf(StringType())
def ids_digest(rows: pa.Array) -> pa.Array:
    """SHA-256 of token ids written as little-endian unsigned 32-bit integers, in lower-case hex."""
    return pa.array([None if ids is None else hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
                     for ids in _id_lists(rows)], pa.string())
