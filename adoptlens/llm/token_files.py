"""Token ids in binary shards, with a minimal perfect hash index from document to place.

A shard is two files.  `.ids` holds the raw ids of its documents in ascending order of id, as
little-endian unsigned integers: of 16 bits if the vocabulary fits, else of 32.  `.index` holds, for a key's slot in the hash, a
fingerprint of the key and the place and length of its document: one lookup and one read give
any document's ids.  Files get names of their own for every attempt; only those in the returned
manifest count, so lost or repeated tasks leave no trace in the result.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adoptlens.llm.lineage import cut
from adoptlens.llm.pieces import SegmentEncoder, byte_level_cuts, cuts_around
from adoptlens.llm.words import batches, mix
from adoptlens.session import job_dir, run_id
from adoptlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: Slots per key on each level of the hash.
ROOM = 1.5

_MANIFEST = "shard int, name string, documents long, ids long"


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    On each level, keys that are alone in their place are settled; the others go on to the next,
    smaller level.  A key's slot is the number of settled places before its own."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0] + [int(x.sum()) for x in levels])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = int(len(keys) * ROOM) + 1
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 where a key is surely unknown."""
        out = np.full(len(keys), -1)
        for level, settled in enumerate(self.levels):
            at = self.place(keys, level, len(settled))
            here = (out < 0) & settled[at]
            out[here] = self.before[level] + self.ranks[level][at[here]]
        return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _index(doc_ids: np.ndarray, length: np.ndarray, width: int) -> bytes:
    """Index of a shard whose documents have these ids and lengths, in file order; `width` is the
    number of bytes per id."""
    start = np.cumsum(length) - length
    keys, first, repeats = np.unique(doc_ids, return_index=True, return_counts=True)
    keys = keys.view(np.uint64)
    perfect = PerfectHash.of(keys)
    slot = perfect.slots(keys)
    table = {"fingerprint": _fingerprint(keys), "start": start[first], "length": length[first], "documents": repeats}
    placed = {}
    for name, values in table.items():
        placed[name] = np.empty_like(values)
        placed[name][slot] = values
    out = io.BytesIO()
    np.savez(out, width=np.array(width), doc_ids=doc_ids, lengths=length, sizes=np.array([len(x) for x in perfect.levels]),
             bits=np.packbits(np.concatenate(perfect.levels or [np.zeros(0, bool)])), **placed)
    return out.getvalue()


class Shard:
    """Keyed access to one written shard."""

    def __init__(self, folder: str, name: str):
        self.store, base = _open(folder)
        self.path = f"{base}/{name}"
        with self.store.open_input_stream(f"{self.path}.index") as file:
            self.index = dict(np.load(io.BytesIO(file.read())))
        bits = np.unpackbits(self.index["bits"])[:self.index["sizes"].sum()].astype(bool)
        self.hash = PerfectHash(np.split(bits, np.cumsum(self.index["sizes"])[:-1]) if len(bits) else [])

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each document's ids; length -1 for documents that aren't here."""
        keys = np.asarray(doc_ids, np.int64).view(np.uint64)
        slot = self.hash.slots(keys)
        known = slot >= 0
        known[known] = self.index["fingerprint"][slot[known]] == _fingerprint(keys[known])
        start, length = np.zeros(len(keys), np.int64), np.full(len(keys), -1)
        start[known], length[known] = self.index["start"][slot[known]], self.index["length"][slot[known]]
        return start, length

    def open(self) -> pa.NativeFile:
        """The file of ids, for `ids`."""
        return self.store.open_input_file(f"{self.path}.ids")

    def ids(self, file: pa.NativeFile, start: int, length: int) -> np.ndarray:
        width = int(self.index["width"])
        file.seek(width * int(start))
        return np.frombuffer(file.read(width * int(length)), f"<u{width}").astype("<u4")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable Latin-1 characters
    stand for themselves, the others are numbered from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in own]
    return {x: chr(x) for x in own} | {x: chr(256 + i) for i, x in enumerate(others)}


#: A word after at most one space, in Latin letters: the tokenizer's pattern keeps it whole.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def segment_encoder(model: Tokenizer) -> SegmentEncoder:
    """The ids of a byte-level tokenizer, by segment.

    Plain words go straight to its merges, which takes a third of the time of a text."""
    added = [x.content for x in model.get_added_tokens_decoder().values()]
    merges, letters = model.model, _byte_letters()

    def encode(segments: list[str]) -> list[list[int]]:
        plain = [bool(_PLAIN_WORD.fullmatch(x)) and x not in added for x in segments]
        rest = iter(model.encode_batch_fast([x for x, p in zip(segments, plain) if not p], add_special_tokens=False))
        return [[t.id for t in merges.tokenize(x.encode().decode("latin-1").translate(letters))] if p else next(rest).ids
                for x, p in zip(segments, plain)]
    return SegmentEncoder(encode, cuts_around(added, byte_level_cuts))


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[SegmentEncoder, int]:
    """The encoder of a tokenizer file and the bytes that one of its ids takes; one process keeps
    them, and the segments known, for later tasks."""
    model = Tokenizer.from_file(path)
    largest = max(model.get_vocab(with_added_tokens=True).values(), default=0)
    return segment_encoder(model), 2 if largest < 1 << 16 else 4


def _write(folder: str, tokenizer: str):
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = _loaded(tokenizer)
        store, base = _open(folder)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        store.create_dir(base, recursive=True)
        doc_ids, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        with store.open_output_stream(f"{base}/{name}.ids") as file:
            for batch in batches(table, "text"):
                ids, first = encoder(batch.column("text"))
                file.write(np.insert(ids, first[1:], END_ID).astype(f"<u{width}").tobytes())
                doc_ids.append(batch.column("doc_id").to_numpy())
                lengths.append(np.diff(first) + 1)
        doc_ids, lengths = np.concatenate(doc_ids), np.concatenate(lengths)
        with store.open_output_stream(f"{base}/{name}.index") as file:
            file.write(_index(doc_ids, lengths, width))
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "name": [name],
                                          "documents": [len(doc_ids)], "ids": [int(lengths.sum())]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every document, write its ids and an end id to shards, and return the manifest.

    Shards are ranges of `doc_id`; null texts count as empty.  Rows without `doc_id` have no key
    and aren't written.  Rows that repeat one are all written; its key leads to the first."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return cut(ordered.mapInArrow(_write(folder, tokenizer), _MANIFEST).where("documents > 0"))


def _read(folder: str):
    def run(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in table:
            for row in batch.to_pylist():
                shard = Shard(folder, row["name"])
                doc_ids, lengths = shard.index["doc_ids"], shard.index["lengths"]
                start, length = shard.find(doc_ids)
                # Rows that repeat a document's id follow its first one.
                start = np.where(np.diff(doc_ids, prepend=doc_ids[0] - 1) != 0, start, np.cumsum(lengths) - lengths)
                length = np.where(np.diff(doc_ids, prepend=doc_ids[0] - 1) != 0, length, lengths)
                with shard.open() as file:
                    sums = [zlib.crc32(shard.ids(file, at, n)) for at, n in zip(start, length)]
                yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "start": start + row["start"], "n_tokens": length,
                                                  "ids_crc32": pa.array(sums, pa.int64())})
    return run


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the shards of a manifest."""
    # One row per shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return placed.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to shards, and read place, length and checksum back from them."""
    target = f"{job_dir(spark, 'token_files')}/{run_id()}"
    manifest = write_token_files(read_table(spark, folder, "documents"), target, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(manifest, target)
