"""Encoding and decoding of documents with a SentencePiece model.

Documents are cut at spaces.  With the pieces of such a model a segment that begins at a space
is encoded alike whatever comes before it, so segments need nothing of each other.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptlens.llm.pieces import SegmentEncoder, space_cuts
from adoptlens.llm.words import batches
from adoptlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"


def segment_encoder(model: sentencepiece.SentencePieceProcessor) -> SegmentEncoder:
    """The model's own ids, by segment.  The space that begins a segment is the one that the
    model puts before every text by itself."""
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
        raise ValueError("the model has pieces with a space inside")
    space = [model.piece_to_id("▁")]

    def encode(segments: list[str]) -> list[list[int]]:
        ids = model.encode([x[1:] if x[0] == " " else x for x in segments], num_threads=1)
        return [found if len(x) > 1 or x != " " else space for x, found in zip(segments, ids)]
    return SegmentEncoder(encode, space_cuts)


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[sentencepiece.SentencePieceProcessor, SegmentEncoder]:
    """The model and its encoder; one process keeps them, and the segments known, for later tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, segment_encoder(model)


def _encoded(batch: pa.RecordBatch, path: str) -> tuple[pa.Array, pa.ListArray]:
    """Number of ids and ids of each text of a batch."""
    # A text's own first space isn't the one that the model adds.
    texts = pa.array([" " + x if x else x for x in batch.column("text").to_pylist()], pa.large_string())
    ids, first = _loaded(path)[1](texts)
    return pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))


def _decoded(ids: pa.ListArray, path: str) -> list[str]:
    model = _loaded(path)[0]
    return [model.decode(x or []) for x in ids.to_pylist()]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """`doc_id`, `n_tokens` and `ids` of every document; null and empty texts have no ids.

    `model` is the path of a SentencePiece model that every executor can read."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_encoded(batch, model)], ["doc_id", "n_tokens", "ids"])
    return _keyed(docs).mapInArrow(run, "doc_id long, n_tokens long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """`encoded` with the column `text`, decoded from `ids`.  The sign U+2581 in a text comes back
    as a space."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in table:
            yield batch.append_column("text", pa.array(_decoded(batch.column("ids"), model), pa.string()))
    return encoded.mapInArrow(run, encoded.withColumn("text", F.lit("")).schema)


def code_pieces(docs: DataFrame, model: str) -> DataFrame:
    """As `encode_pieces`, with `text_crc32`: the checksum of the text that the ids decode to.

    Both directions run in one Python step, so the ids cross to Spark once."""
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(table, "text"):
            n, ids = _encoded(batch, model)
            sums = [zlib.crc32(x.encode()) for x in _decoded(ids, model)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, ids, pa.array(sums, pa.int64())],
                                             ["doc_id", "n_tokens", "ids", "text_crc32"])
    return _keyed(docs).mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, text_crc32 long")


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document under the model in TOKENIZER_DIR, and the checksum of their text."""
    return code_pieces(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
