"""Encode text to token ids and back. Frequent words are looked up in a compiled lexicon; the rest use exact BPE."""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm.bpe import BpeModel
from habitlens.llm.corpus import select_id_and_valid_utf8
from habitlens.llm.pretokens import WORD_CHUNK_BYTES, PreTokenizer, frequent_pretokens
from habitlens.llm.sharing import broadcast
from habitlens.llm.slabs import iter_chunks
from habitlens.llm.transducer import Transducer, compile_transducer
from habitlens.runtime import get_shared_dir
from habitlens.sources.folders import qualify_path, write_bytes


def publish_lexicon(docs: DataFrame, model: BpeModel, n_words: int = 65_536) -> str:
    """Compile a lexicon of frequent words in ``docs``, distribute it to executors, and return its SparkFiles name.

    The file is left in the shared directory so that executors added later can fetch it.
    """
    spark = docs.sparkSession
    file_name = f"habitlens-lexicon-{uuid.uuid4().hex}.bin"
    words = frequent_pretokens(docs, model, n_words)
    path = f"{get_shared_dir(spark)}/{file_name}"
    write_bytes(
        spark,
        path,
        compile_transducer(
            dict(zip(words.to_pylist(), model.encode(words).to_pylist()))
        ),
    )
    pa.default_memory_pool().release_unused()
    spark.sparkContext.addFile(qualify_path(spark, path))
    return file_name


def encode_documents(
    docs: DataFrame, model: BpeModel, lexicon: str | None = None
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, regardless of its id, without a shuffle.

    Null and empty texts yield an empty array. Special tokens are never inserted, but are encoded if they appear in
    the text. ``lexicon`` is the result of :func:`publish_lexicon` for the same model and any corpus (``docs`` by
    default). It affects only performance, never the output.
    """
    lexicon = lexicon or publish_lexicon(docs, model)
    encode = partial(
        _encode_batches, model=broadcast(docs.sparkSession, model), lexicon=lexicon
    )
    return select_id_and_valid_utf8(docs).mapInArrow(
        encode, "doc_id long, ids array<int>"
    )


def decode_ids(ids: Column, model: BpeModel) -> Column:
    """Decode ids to space-separated vocabulary tokens, matching a tokenizer file that defines no decoder.

    Special tokens are preserved; unknown and null ids are skipped. This runs in the JVM.
    """
    # Use a single literal so the optimizer constant-folds the split. Tokens never contain a newline.
    tokens = F.split(F.lit("\n".join(model.tokens)), "\n")
    return F.array_join(F.transform(ids, lambda token_id: F.get(tokens, token_id)), " ")


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, lexicon: str
) -> Iterator[pa.RecordBatch]:
    pretokenizer = PreTokenizer(model.value)
    transducer = Transducer(SparkFiles.get(lexicon))
    for chunk in iter_chunks(batches, WORD_CHUNK_BYTES):
        words, word_indices, offsets = pretokenizer.split(chunk["text"])
        in_lexicon, lexicon_ids = transducer.look_up(words)
        encoded = pa.concat_arrays(
            [lexicon_ids, model.value.encode(words.filter(~in_lexicon))]
        )
        encoded_indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        ordered_ids = encoded.take(encoded_indices[word_indices])
        text_offsets = ordered_ids.offsets.to_numpy()[offsets].astype(np.int32)
        ids = pa.ListArray.from_arrays(text_offsets, ordered_ids.values)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
