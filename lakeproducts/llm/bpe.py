"""Byte-level BPE tokenization using a global shuffle of distinct words.

Texts are split into words (pre-tokens). Each distinct word in the corpus is sent to one task and
encoded once. Its token ids are then joined back to the positions where it occurs.

Shuffling one row per position would take several times the size of the corpus, and frequent words
would be hot keys. Positions are therefore pre-aggregated by *block*, a size-bounded group of
documents. A block emits each distinct word once, in one compressed row per hash bucket.
"""

import base64
import heapq
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lakeproducts.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    iter_chunk_slices,
    iter_text_chunk_slices,
)
from lakeproducts.llm.frames import text_or_empty
from lakeproducts.llm.pretokens import Pretokenizer
from lakeproducts.session import get_shuffle_partitions
from lakeproducts.storage.scratch import materialize

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 16 * 2**20

_ITEMS_PER_BATCH = 2**18
_INVALID_UTF8_BYTE = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ranks. A token's rank is its id, and lower ranks are merged first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including null or duplicate document ids.

    Null or empty text yields no tokens. Special tokens are treated as ordinary text. `block_bytes`
    trades task memory against shuffle size and does not affect results. `round_trip` adds the same
    `decoded` column as `decode`, without sending the ids to a second Python worker.
    """
    spark = docs.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    ranks = spark.sparkContext.broadcast(dict(vocabulary.ranks))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType
    block_schema = StructType.fromDDL(
        "block long, bucket int, words binary, positions binary, homes binary, lengths binary"
    ).add("doc_ids", ArrayType(id_type))

    pretokenizer = Pretokenizer(vocabulary.pattern)
    splitter = _BlockSplitter(
        pretokenizer, block_bytes, num_buckets, to_arrow_schema(block_schema)
    )
    block_rows = materialize(texts.mapInArrow(splitter.split, block_schema)).rows
    encoded = (
        block_rows.where("bucket IS NOT NULL")
        .select("block", "bucket", "words")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            partial(_encode_words, ranks),
            "block long, bucket int, counts binary, ids binary",
        )
        .groupBy("block")
        .agg(
            sort_array(collect_list(struct("bucket", "counts", "ids"))).alias("encoded")
        )
    )
    block_metadata = block_rows.where("bucket IS NULL").drop("bucket", "words")
    encoded_blocks = block_metadata.join(encoded.hint("merge"), "block", "left")
    output_schema = (
        StructType().add("doc_id", id_type).add("ids", ArrayType(IntegerType()))
    )
    if not round_trip:
        return encoded_blocks.mapInArrow(_reassemble_documents, output_schema)
    token_table = _broadcast_token_table(spark, vocabulary)

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble_documents(batches):
            yield batch.append_column(
                "decoded", _join_tokens(batch["ids"], token_table.value)
            )

    return encoded_blocks.mapInArrow(
        reassemble_and_decode, output_schema.add("decoded", "binary")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token `ids` into a binary `decoded` column.

    The result is null if `ids` is null or contains a null or unknown id. The token lookup table
    is broadcast and indexed by id, so decoding preserves token order and needs no shuffle.
    """
    token_table = _broadcast_token_table(encoded.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(
            id_lists.value_lengths().fill_null(0), _ITEMS_PER_BATCH
        )
        return pa.concat_arrays(
            [_join_tokens(id_lists[chunk], token_table.value) for chunk in chunks]
        )

    return encoded.withColumn("decoded", decode_ids("ids"))


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word's bytes by merging adjacent pairs, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get

    # Doubly linked list of tokens, indexed by start offset.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    pairs = ((get_rank(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if next_start[start] != middle or next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, -1, start
        if start and (rank := get_rank(word[prev_start[start] : stop])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], start, stop))
        if (
            stop < size
            and (rank := get_rank(word[start : next_start[stop]])) is not None
        ):
            heapq.heappush(heap, (rank, start, stop, next_start[stop]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


@dataclass(frozen=True)
class _BlockSplitter:
    """Splits texts into blocks, each with one row of positions and one row of words per bucket."""

    pretokenizer: Pretokenizer
    block_bytes: int
    buckets: int
    schema: pa.Schema

    def split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, rows in enumerate(
            map(self._rows, self._blocks(batches)), first_block_id
        ):
            yield pa.RecordBatch.from_pylist(
                [row | {"block": block_id} for row in rows], self.schema
            )

        # The worker is reused and would otherwise retain a block's memory through later stages.
        pa.default_memory_pool().release_unused()

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for sub_batch in (
                batch[chunk] for chunk in iter_text_chunk_slices(batch["text"])
            ):
                words = self.pretokenizer.words(sub_batch["text"])
                buffer.append(
                    pa.record_batch({"doc_id": sub_batch["doc_id"], "words": words})
                )
                buffered_bytes += sub_batch.nbytes
                if buffered_bytes >= self.block_bytes:
                    yield pa.Table.from_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def _rows(self, documents: pa.Table) -> Iterator[dict]:
        dict_encoded = (
            pc.list_flatten(documents["words"]).dictionary_encode().combine_chunks()
        )
        codes = dict_encoded.indices.to_numpy()

        # Frequent words get small codes, which compress well. Words that occur once all share
        # code 0: they sort last and in order of occurrence, so their indices can be recovered.
        frequency = np.bincount(codes)
        frequency_order = np.argsort(-frequency, kind="stable")
        frequency_codes = np.where(
            frequency > 1, np.argsort(frequency_order) + 1, 0
        ).astype(np.int32)
        words = dict_encoded.dictionary.take(frequency_order).to_numpy(
            zero_copy_only=False
        )
        bucket_ids = np.fromiter(map(zlib.crc32, words), np.int64) % self.buckets
        yield {
            "doc_ids": documents["doc_id"].to_pylist(),
            "lengths": _pack_varints(pc.list_value_length(documents["words"])),
            "positions": _pack_varints(frequency_codes[codes]),
            "homes": _pack_varints(bucket_ids),
        }
        bucketed_words = words[np.argsort(bucket_ids, kind="stable")]
        for bucket, (start, stop) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(bucket_ids)))
        ):
            if start < stop:
                packed = zstandard.compress(
                    _INVALID_UTF8_BYTE.join(bucketed_words[start:stop])
                )
                yield {"bucket": bucket, "words": packed}


def _encode_words(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each block's words as token ids. A given word is always routed to the same task."""
    encode_word = cache(partial(merge_word, ranks=ranks.value))
    for batch in batches:
        counts, ids = [], []
        for packed in batch["words"]:
            encoded = list(
                map(
                    encode_word,
                    zstandard.decompress(packed.as_py()).split(_INVALID_UTF8_BYTE),
                )
            )
            counts.append(_pack_varints(np.fromiter(map(len, encoded), np.int32)))
            ids.append(
                _pack_varints(np.fromiter(chain.from_iterable(encoded), np.int32))
            )
        key_columns = {name: batch[name] for name in ("block", "bucket")}
        yield pa.record_batch(key_columns | {"counts": counts, "ids": ids})


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map token ids back to their word positions and split each block into documents."""
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        encoded_buckets = block["encoded"].as_py() or []
        ids, counts = (
            np.concatenate(
                [
                    np.zeros(0, np.int32),
                    *(_unpack_varints(bucket[name]) for bucket in encoded_buckets),
                ]
            )
            for name in ("ids", "counts")
        )
        bucket_ids, word_indices, doc_lengths = (
            _unpack_varints(block[name].as_py())
            for name in ("homes", "positions", "lengths")
        )
        singletons = np.flatnonzero(word_indices == 0)
        word_indices -= 1
        word_indices[singletons] = np.arange(
            len(bucket_ids) - len(singletons), len(bucket_ids)
        )
        ids_by_word = to_list_array(ids, counts).take(
            np.argsort(np.argsort(bucket_ids, kind="stable"))
        )
        doc_offsets = sizes_to_offsets(doc_lengths)
        for chunk in iter_chunk_slices(doc_lengths, _ITEMS_PER_BATCH):
            bounds = doc_offsets[chunk.start : chunk.stop + 1]
            ids_by_position = ids_by_word.take(word_indices[bounds[0] : bounds[-1]])
            token_offsets = ids_by_position.offsets.take(bounds - bounds[0])
            ids_by_doc = pa.ListArray.from_arrays(token_offsets, ids_by_position.values)
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[chunk], "ids": ids_by_doc}
            )


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    token_table = pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
    )
    return spark.sparkContext.broadcast(token_table)


def _join_tokens(id_lists: pa.ListArray, token_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_table))), ids, None
    )
    tokens_by_row = to_list_array(
        token_table.take(valid_ids), id_lists.value_lengths().fill_null(0)
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens_by_row, b""), None)


def _pack_varints(values: Sequence[int]) -> bytes:
    """Encode non-negative integers as varints, group the bytes by significance, and compress."""
    remaining, planes = np.asarray(values), []
    while len(remaining):
        has_more = remaining > 127
        planes.append((remaining & 127).astype(np.uint8) | has_more.view(np.uint8) << 7)
        remaining = remaining[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def _unpack_varints(packed: bytes) -> np.ndarray:
    def decode_planes(planes: np.ndarray, count: int) -> np.ndarray:
        values = (planes[:count] & 127).astype(np.int32)
        continuations = np.flatnonzero(planes[:count] > 127)
        if len(continuations):
            values[continuations] |= (
                decode_planes(planes[count:], len(continuations)) << 7
            )
        return values

    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return decode_planes(planes, np.count_nonzero(planes <= 127))
