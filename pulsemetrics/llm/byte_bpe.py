"""Byte-level BPE over Arrow batches: texts to token ids with character offsets, and back."""

from __future__ import annotations

import base64
import functools
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import models

from pulsemetrics.llm.batches import with_batch_columns
from pulsemetrics.llm.pieces import as_characters, split_pieces

#: Pre-tokens whose ids a worker remembers; past this number it starts anew.
REMEMBERED_PIECES = 150_000
#: Bytes of texts or ids that a worker turns into Python objects at a time.
PART_BYTES = 4_000_000
#: Ids of one document that are decoded at a time.
DECODED_IDS = 100_000


class _PieceIds(dict):
    """Token ids by pre-token, computed by the library when first asked for."""

    def __init__(self, model: models.BPE):
        self.model = model

    def __missing__(self, piece: str) -> tuple[int, ...]:
        self[piece] = ids = tuple(t.id for t in self.model.tokenize(as_characters(piece.encode())))
        return ids


def _ranks(file: bytes) -> dict[bytes, int]:
    """Ranks by token, from one base64 token and its rank, which is its id, per line."""
    lines = (line.split() for line in file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteTable:
    """The bytes of each token id."""

    def __init__(self, rank_of: dict[bytes, int]):
        self.token = [b""] * (max(rank_of.values(), default=-1) + 1)
        for token, rank in rank_of.items():
            self.token[rank] = token

    def decode(self, ids: np.ndarray) -> bytes:
        """Joins the tokens' bytes; few ids at a time become Python objects."""
        parts = (ids[i : i + DECODED_IDS].tolist() for i in range(0, len(ids), DECODED_IDS))
        return b"".join(b"".join(map(self.token.__getitem__, part)) for part in parts)


class ByteBpe(ByteTable):
    """The tokenizer of a rank file."""

    def __init__(self, rank_of: dict[bytes, int]):
        super().__init__(rank_of)
        name = {token: as_characters(token) for token in rank_of}
        # Any two tokens may merge if together they make a token; the lowest rank goes first.
        merges = sorted(
            (rank, rank_of[token[:i]], name[token[:i]], name[token[i:]])
            for token, rank in rank_of.items()
            for i in range(1, len(token))
            if token[:i] in rank_of and token[i:] in rank_of
        )
        model = models.BPE(
            {name[token]: rank for token, rank in rank_of.items()},
            [(left, right) for _, _, left, right in merges],
            ignore_merges=True,
        )
        self.pieces = _PieceIds(model)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin, with the end."""
        ids, starts = array("i"), [0]
        for text in texts:
            if len(self.pieces) > REMEMBERED_PIECES:
                self.pieces.clear()
            ids.extend(chain.from_iterable(map(self.pieces.__getitem__, split_pieces(text))))
            starts.append(len(ids))
        return np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32), np.array(starts, np.int32)

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token, and the one after its last.

        A token that holds only part of a character's bytes spans that whole character.
        """
        if not len(ids):
            return np.empty(0, np.int32), np.empty(0, np.int32)
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(self.token[i]) for i in ids])
        starts = np.concatenate([[0], ends[:-1]])
        return character[starts].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)


@functools.lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> ByteBpe:
    return ByteBpe(_ranks(ranks))


@functools.lru_cache(maxsize=2)
def _byte_table(ranks: bytes) -> ByteTable:
    return ByteTable(_ranks(ranks))


def _read(df: DataFrame, rank_file: str):
    with open(rank_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_file: str, with_offsets: bool = False) -> DataFrame:
    """``docs`` with token_ids, the ids of the whole ``text`` without special tokens.

    ``with_offsets`` adds token_starts and token_ends, in characters of the text. A null text
    counts as empty and has no tokens. Other columns pass through; columns with the new names
    are replaced.
    """
    ranks = _read(docs, rank_file)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        tokenizer = _tokenizer(ranks.value)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        ids, starts = tokenizer.encode(texts)
        lists = [ids]
        if with_offsets:
            spans = [tokenizer.offsets(t, ids[a:b]) for t, a, b in zip(texts, starts, starts[1:])]
            lists += [np.concatenate([s[k] for s in spans] or [ids]) for k in (0, 1)]
        return [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in lists]

    names = ["token_ids", *(["token_starts", "token_ends"] if with_offsets else [])]
    fields = [T.StructField(n, T.ArrayType(T.IntegerType())) for n in names]
    return with_batch_columns(docs, compute, fields, max_bytes=PART_BYTES)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with decoded, the bytes that ``token_ids`` stand for.

    Bytes, not text: ids cut out of a longer list may begin or end within a character. A null
    list gives no bytes; an id past the end of the vocabulary raises an error.
    """
    ranks = _read(encoded, rank_file)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        table, column = _byte_table(ranks.value), batch.column("token_ids")
        ids = column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return [pa.array([table.decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())]

    return with_batch_columns(
        encoded, compute, [T.StructField("decoded", T.BinaryType())], max_bytes=PART_BYTES
    )
