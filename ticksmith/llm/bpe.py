"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F, types as T

#: The split pattern that the rank files were built with.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: No match of the pattern goes on from a letter or digit to one of these.
SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?=[\s\p{P}])")
CHUNK_CHARS = 50_000


@lru_cache(maxsize=4)
def encoding_of(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str, chunk_chars: int = CHUNK_CHARS) -> list[int]:
    """Token ids of a whole text, equal to those of one ``encode_ordinary`` call.

    Long texts go to the library in chunks that end where no split match crosses.
    A stretch without such a place is split here, and each match encoded by itself,
    since the library's regex engine gives up on very long matches.
    """
    if len(text) <= chunk_chars:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    while start < len(text):
        cut = SAFE_CUT.search(text, start + chunk_chars)
        end = cut.start() if cut else len(text)
        if end - start <= 2 * chunk_chars:
            ids += encoding.encode_ordinary(text[start:end])
        else:
            for match in regex.finditer(SPLIT_PATTERN, text[start:end]):
                ids += encoding._encode_single_piece(match.group())
        start = end
    return ids


def _slices(batches, rows: int = 500):
    """The same rows in small batches, so that few texts and their ids are in memory at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(texts: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column.

    Null texts encode as empty ones, and an existing column named ``ids`` is replaced.
    The driver reads the rank file (about 1 MB), so executors need no copy of it.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    kept = texts.drop(ids)

    def run(batches):
        encoding = encoding_of(ranks.value)
        for batch in _slices(batches):
            column = batch.column(batch.schema.get_field_index(text))
            found = pa.array([np.array(encode_text(encoding, value.as_py() or ""), np.int32)
                              for value in column], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, ids])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields,
                                              T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(tokens: DataFrame, rank_path: str, ids: str = "token_ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each id array stands for; null arrays decode to no bytes.

    The result is binary: ids cut anywhere need not end at a character.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    kept = tokens.drop(decoded)

    def run(batches):
        encoding = encoding_of(ranks.value)
        for batch in _slices(batches):
            column = batch.column(batch.schema.get_field_index(ids))
            found = pa.array([encoding.decode_bytes(value.as_py() or []) for value in column],
                             pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found],
                                             [*batch.schema.names, decoded])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields,
                                              T.StructField(decoded, T.BinaryType())]))


def token_digests(documents: DataFrame, rank_path: str) -> DataFrame:
    """Per document, its token count and the digests of its ids and of their decoding."""
    encoded = encode(documents.select("doc_id", "text"), rank_path).drop("text")
    decoded = decode(encoded, rank_path)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
