"""Byte-pair encoding and decoding of a corpus, with token ids matching the tokenizers library.

The merge list is broadcast and each task streams its texts through the transducer, so no shuffle is
needed. ``tokenizer`` is the path to a byte-level BPE file, as accepted by ``read_vocabulary``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm import batches
from tallyframe.llm.transducer import StreamingDecoder, StreamingEncoder
from tallyframe.llm.vocabulary import read_vocabulary

PACKED_ID_DTYPE = np.dtype("<u4")

# Number of characters or token ids passed to a transducer at a time.
_STREAM_CHUNK_SIZE = 4096


def encode_texts(
    docs: DataFrame,
    tokenizer: str | None = None,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text and add n_tokens and token_ids. Null or empty text has no tokens.

    token_ids is an array or, with ``packed``, a binary value of little-endian uint32 ids, the
    format that training data loaders memory-map. Special tokens in the text are encoded as their
    own ids, but none are added. ``round_trip`` also adds decoded, the text decoded from the ids.

    No truncation or padding is applied. Duplicate rows are preserved, existing columns with the
    output names are overwritten, and empty input returns no rows.
    """
    vocabulary = read_vocabulary(tokenizer)
    transducers = docs.sparkSession.sparkContext.broadcast(
        (StreamingEncoder(vocabulary), StreamingDecoder(vocabulary))
    )
    fields = {"n_tokens": "long", "token_ids": "binary" if packed else "array<int>"}
    if round_trip:
        fields["decoded"] = "string"

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = transducers.value
        packed_rows = [
            b"".join(encoder.encode(_iter_chunks(doc))) for doc in texts.to_pylist()
        ]
        ids = [np.frombuffer(row, PACKED_ID_DTYPE) for row in packed_rows]
        columns = [
            pa.array(map(len, ids), pa.int64()),
            pa.array(packed_rows, pa.binary()) if packed else _to_list_array(ids),
        ]
        if round_trip:
            columns.append(
                pa.array(
                    [_decode_ids(decoder, row_ids) for row_ids in ids], pa.string()
                )
            )
        return columns

    result = batches.apply_text_udf(
        docs, text, encode, ", ".join(map(" ".join, fields.items()))
    )
    return batches.with_struct_fields(docs, result, *fields)


def decode_tokens(
    df: DataFrame, tokenizer: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids, including special tokens, into the decoded column.

    Null decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD.
    """
    batches.ship_library(df.sparkSession)
    decoder = df.sparkSession.sparkContext.broadcast(
        StreamingDecoder(read_vocabulary(tokenizer))
    )

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_decode_ids(decoder.value, _read_token_ids(row)) for row in rows],
            pa.string(),
        )

    return df.withColumn("decoded", decode(column(ids)))


def _iter_chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + _STREAM_CHUNK_SIZE]
        for start in range(0, len(values), _STREAM_CHUNK_SIZE)
    )


def _decode_ids(decoder: StreamingDecoder, ids: np.ndarray) -> str:
    return "".join(decoder.decode(_iter_chunks(ids)))


def _to_list_array(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = batches.sizes_to_offsets([len(row_ids) for row_ids in ids]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))


def _read_token_ids(row: pa.Scalar) -> np.ndarray:
    if row.is_valid and isinstance(row, pa.ListScalar):
        return row.values.drop_null().to_numpy()
    return np.frombuffer(row.as_py() or b"", PACKED_ID_DTYPE)
