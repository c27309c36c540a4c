"""Pack documents into one row per block, so a join needs only each block's distinct words or ids.

These functions run on executors. A block's ``rows`` hold its documents' other columns as Arrow IPC.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from riskloom.llm.workers import release_memory

# Texts are dictionary-encoded: ``words`` are the distinct words, and ``numbers`` index into them.
WORD_BLOCK_SCHEMA = "rows binary, numbers binary, words array<string>"
# Here ``rows`` include the documents' token ids, and ``ids`` are the distinct token ids.
TOKEN_BLOCK_SCHEMA = "rows binary, ids array<int>"

_ITEMS_PER_BATCH = 2**18


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(value: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_next_batch()


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)


def _iter_batch_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return (start, end) ranges of whole lists, each with about ``_ITEMS_PER_BATCH`` items."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // _ITEMS_PER_BATCH, prepend=-1))
    return pairwise([*starts, len(offsets) - 1])


def word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``WORD_BLOCK_SCHEMA`` block for each batch of (row, words)."""
    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        # Frequent words get low indices, which compress well when split into byte planes.
        freq_order = np.argsort(-np.bincount(words.indices), kind="stable")
        word_indices = (
            pa.array(freq_order.argsort(), pa.uint32()).take(words.indices).to_numpy()
        )
        rows = pa.record_batch(
            {"row": batch["row"], "size": batch["words"].value_lengths()}
        )
        block = {
            "rows": [_serialize_batch(rows)],
            "numbers": [
                zstandard.compress(
                    word_indices.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                )
            ],
            "words": pa.ListArray.from_arrays(
                [0, len(freq_order)], words.dictionary.take(freq_order)
            ),
        }
        del batch, words, word_indices
        release_memory()
        yield pa.record_batch(block)


def _merge_ids_by_position(*tables: pa.Table) -> pa.ListArray:
    non_null_tables = (
        table.select(["position", "ids"]).drop_null() for table in tables
    )
    merged = pa.concat_tables(non_null_tables, promote_options="default")
    return merged.sort_by("position")["ids"].combine_chunks()


def iter_encoded_batches(
    block: pa.Table, other_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (row, ids) from a word block, whose payload is stored at position 0.

    Together, the two tables must contain the (position, ids) of every word in the block.
    """
    ids_by_position = _merge_ids_by_position(block, other_words)
    payload_index = block["position"].index(0).as_py()
    rows = _deserialize_batch(block["rows"][payload_index])
    byte_planes = np.frombuffer(
        zstandard.decompress(block["numbers"][payload_index].as_buffer()), np.uint8
    )
    word_offsets = _lengths_to_offsets(rows["size"].to_numpy())
    for start, end in _iter_batch_ranges(word_offsets):
        index_bytes = byte_planes.reshape(4, -1)[
            :, word_offsets[start] : word_offsets[end]
        ].T.copy()
        ids = ids_by_position.take(index_bytes.view(np.uint32).ravel())
        token_offsets = ids.offsets.take(
            word_offsets[start : end + 1] - word_offsets[start]
        )
        encoded_texts = pa.ListArray.from_arrays(token_offsets, ids.values)
        yield pa.record_batch({"row": rows["row"][start:end], "ids": encoded_texts})


def token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split (row, ids) batches into small ``TOKEN_BLOCK_SCHEMA`` blocks. No list or id may be null."""
    for batch in batches:
        for start, end in _iter_batch_ranges(batch["ids"].offsets.to_numpy()):
            distinct_ids = batch["ids"][start:end].flatten().unique()
            ids = pa.ListArray.from_arrays([0, len(distinct_ids)], distinct_ids)
            yield pa.record_batch(
                {"rows": [_serialize_batch(batch[start:end])], "ids": ids}
            )


def decoded_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode (id, piece, rows) batches to (row, ids, text). ``rows`` must follow all their ids."""
    pieces_by_id = {}
    for batch in batches:
        pieces_by_id.update(
            zip(batch["id"].fill_null(-1).to_numpy(), batch["piece"].to_numpy(False))
        )
        vocab_ids = pa.array(pieces_by_id, pa.int32())
        vocab_pieces = pa.array(pieces_by_id.values(), pa.binary())
        for rows in map(_deserialize_batch, batch["rows"].drop_null()):
            indices = pc.index_in(rows["ids"].flatten(), vocab_ids)
            if indices.null_count:
                raise RuntimeError("The join did not keep the ids of a block in order")
            pieces = pa.ListArray.from_arrays(
                rows["ids"].offsets, vocab_pieces.take(indices)
            )
            texts = (
                text.as_py().decode(errors="replace")
                for text in pc.binary_join(pieces, b"")
            )
            yield rows.append_column("text", pa.array(texts, pa.string()))
