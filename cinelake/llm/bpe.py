"""Byte-pair encoding (BPE) with a precompiled lexicon of frequent corpus words, and decoding.

A few common words make up most of a corpus. They are encoded once and compiled, with their token
IDs, into a minimal transducer that every executor memory-maps. Out-of-lexicon words are encoded on
the fly with the same merge rules, so the lexicon affects only performance, never the token IDs.

Token IDs are packed into one binary column as little-endian uint32, the format trainers consume.
"""

import json
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.kernels.blocks import (
    iter_blocks,
    get_string_buffers,
    to_string_array,
    split_words,
)
from cinelake.llm.kernels.merges import BytePairModel
from cinelake.llm.kernels.transducer import (
    MAX_WORD_BYTES,
    Transducer,
    compile_transducer,
)
from cinelake.llm.vocabulary import get_top_words, count_words
from cinelake.sources import files

MAX_LEXICON_WORDS = 2**17

_ID_BYTES = 4
_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"


def load_model(path: str | Path) -> BytePairModel:
    """Load a tokenizer file. The model is serialized with the job, so executors need no file access."""
    return BytePairModel(json.loads(Path(path).read_text(encoding="utf-8")))


def compile_lexicon(
    docs: DataFrame,
    model: BytePairModel,
    output_dir: str,
    max_words: int = MAX_LEXICON_WORDS,
) -> str:
    """Compile the ``max_words`` most frequent words into a new lexicon file and return its path.

    ``output_dir`` must be on shared storage. The file is reusable for any corpus with the same ``model``.
    """
    word_counts = count_words(docs, lower=False).filter(
        F.octet_length("word") <= MAX_WORD_BYTES
    )
    top_words = get_top_words(word_counts, max_words)["word"].to_pylist()
    content = compile_transducer(
        dict(zip(top_words, model.encode_words(top_words).to_pylist()))
    )
    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    files.write_file(docs.sparkSession, output_dir, file_name, content)
    return f"{output_dir}/{file_name}"


def encode_documents(
    docs: DataFrame, model: BytePairModel, lexicon_path: str
) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``token_ids``; null or blank text has no tokens.

    No special tokens are added, but any that appear literally in the text map to their own IDs.
    """
    encode = partial(
        _encode_batches, model, _distribute_lexicon(docs.sparkSession, lexicon_path)
    )
    return _select_texts(docs).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(encoded_docs: DataFrame, model: BytePairModel) -> DataFrame:
    """Return the :func:`encode_documents` columns plus ``decoded``, the space-joined tokens.

    Null ``token_ids`` decode to an empty string, and out-of-vocabulary IDs are skipped.
    """
    df = encoded_docs.select(F.col("doc_id").cast("long"), "n_tokens", "token_ids")
    return df.mapInArrow(partial(_decode_batches, model), _DECODED_SCHEMA)


def round_trip_documents(
    docs: DataFrame, model: BytePairModel, lexicon_path: str
) -> DataFrame:
    """Encode and then decode using one Python worker per task; separate calls would use two."""
    encode = partial(
        _encode_batches, model, _distribute_lexicon(docs.sparkSession, lexicon_path)
    )
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(model, encode(batches)), _DECODED_SCHEMA
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _distribute_lexicon(spark: SparkSession, lexicon_path: str) -> str:
    """Distribute the lexicon to all current and future executors; return its ``SparkFiles`` name."""
    file_system, path = files.resolve_hadoop_path(spark, lexicon_path)
    spark.sparkContext.addFile(file_system.makeQualified(path).toUri().toString())
    return path.getName()


def _encode_batches(
    model: BytePairModel, lexicon_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon = Transducer(SparkFiles.get(lexicon_name))
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            token_ids, offsets = _encode(batch["text"][block], model, lexicon)
            offsets_buffer = pa.array(offsets * _ID_BYTES, pa.int32()).buffers()[1]
            buffers = [None, offsets_buffer, pa.py_buffer(token_ids.astype("<u4"))]
            packed_ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
            columns = [batch["doc_id"][block], np.diff(offsets), packed_ids]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "token_ids"])


def _encode(
    texts: pa.Array, model: BytePairModel, lexicon: Transducer
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token IDs and the offsets of each text within it."""
    texts = to_string_array(texts)
    for token in model.added:
        texts = pc.replace_substring(texts, token, f" {token} ")
    words, word_offsets = split_words(texts)
    dict_encoded = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(dict_encoded.dictionary)
    fallback_ids = model.encode_words(
        dict_encoded.dictionary.filter(~in_lexicon).to_pylist()
    )
    lookup_indices = (
        np.where(
            in_lexicon, np.cumsum(in_lexicon), len(lexicon_ids) + np.cumsum(~in_lexicon)
        )
        - 1
    )
    token_ids = pa.concat_arrays([lexicon_ids, fallback_ids]).take(
        lookup_indices[dict_encoded.indices.to_numpy()]
    )
    return token_ids.flatten().to_numpy(), token_ids.offsets.to_numpy()[
        word_offsets
    ].astype(np.int64)


def _decode_batches(
    model: BytePairModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["token_ids"]):
            packed_ids, offsets = get_string_buffers(
                batch["token_ids"][block].cast(pa.binary()).fill_null(b"")
            )
            if (offsets % _ID_BYTES).any():
                raise ValueError("token_ids must hold whole 32-bit integers")
            decoded = model.decode(packed_ids.view("<u4"), offsets // _ID_BYTES)
            yield batch[block].append_column("decoded", decoded)
