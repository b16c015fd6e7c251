"""Exact SentencePiece encoding that segments each distinct word once.

In vocabularies whose pieces never continue after a word into the next white-space
marker, a text's ids are those of its marked words, one after the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"


class ChunkTable:
    """The ids of every distinct marked word seen so far, as bytes; emptied when it exceeds ``max_chunks``."""

    def __init__(self, model_file: str, max_chunks: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        crossing = [p for p in pieces if re.search(f"[^{MARKER}]{MARKER}", p)]
        if crossing or self.model.encode("a  b", out_type=str)[:1] != [MARKER + "a"]:
            raise ValueError("the model joins words across white space or changes it; encode whole texts instead")
        self.max_chunks = max_chunks
        self.ids: dict[str, bytes] = {}

    @staticmethod
    def chunks(text: str) -> list[str]:
        """The text's words, each with the spaces before it but for the first, which stands for the marker."""
        text = text.replace(MARKER, " ")
        if not text:
            return []
        if "  " not in text and text[-1] != " " and text[0] != " ":
            return text.split(" ")
        return [c[1:] for c in re.findall(" +[^ ]*", " " + text)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with those that mark its begin and end."""
        split = [self.chunks(text) for text in texts]
        if len(self.ids) > self.max_chunks:
            self.ids = {}
        new = list({c for chunks in split for c in chunks} - self.ids.keys())
        for chunk, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            # A lone marker is a word of its own, but the library gives an empty text no ids.
            self.ids[chunk] = np.array(ids if chunk else [self.model.piece_to_id(MARKER)], np.uint32).tobytes()
        begin, end = (np.uint32(k).tobytes() for k in (self.model.bos_id(), self.model.eos_id()))
        return [np.frombuffer(begin + b"".join(map(self.ids.__getitem__, chunks)) + end, np.uint32) for chunks in split]


def encoded_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Each whole text as SentencePiece ids, and what the ids decode to.

    Returns ``id_col``, ``n_tokens`` (begin and end ids included), ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded text in
    UTF-8) and, if asked for, ``ids``. A null text counts as empty. ``model_file``
    is a path that every executor can open.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model_file)
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                ids = table.encode([t or "" for t in part.column(1).to_pylist()])
                decoded = table.model.decode([x.tolist() for x in ids], num_threads=1)
                columns = [
                    part.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded]),
                ]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return texts.mapInArrow(read, schema).withColumnRenamed("id", id_col)
