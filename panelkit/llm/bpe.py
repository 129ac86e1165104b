"""Byte-pair encoding and decoding of a corpus, producing the same ids as the tokenizers library.

Encodings of the most frequent words are precomputed and compiled into a transducer, which is fetched
once per node and memory-mapped by its workers. Words missing from this lexicon fall back to exact
BPE merging, so the lexicon only affects performance.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quoted
from panelkit.llm.batches import (
    BATCH_BYTES,
    Columns,
    from_binary_array,
    map_chunks,
    text_udf,
    to_list_array,
)
from panelkit.llm.pretokens import PreTokenizer
from panelkit.llm.rows import ScratchSpace, most_frequent
from panelkit.llm.transducer import Transducer, compile_transducer
from panelkit.llm.vocabulary import Vocabulary
from panelkit.session import get_shared_dir
from panelkit.sources.filesystem import Folder, ScratchFolder

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_LENGTH = 32


def _sanitize_utf8(text_column: str) -> Column:
    return F.make_valid_utf8(F.col(quoted(text_column))).alias("text")


@dataclass(frozen=True)
class Codec:
    """A BPE vocabulary, its pre-tokenizer and the SparkFiles name of its compiled lexicon."""

    vocabulary: Vocabulary
    splitter: PreTokenizer
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word in the batch is looked up or merged only once."""
        words, text_offsets = self.splitter.split(texts)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = Transducer.map_file(
            SparkFiles.get(self.lexicon_file)
        ).look_up(words.dictionary)
        miss_idx = np.flatnonzero(~in_lexicon)
        encoding_idx = np.arange(len(in_lexicon))
        encoding_idx[miss_idx] = len(in_lexicon) + np.arange(len(miss_idx))
        encodings = pa.concat_arrays(
            [lexicon_ids, self.vocabulary.merge(words.dictionary.take(miss_idx))]
        )
        ids_per_word = encodings.take(encoding_idx[words.indices.to_numpy()])
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )


def compile_codec(
    docs: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> Codec:
    """Build a codec whose lexicon holds up to ``lexicon_words`` of the most frequent words in ``docs``.

    ``tokenizer_file`` is a byte-level BPE model in the tokenizers library's JSON format, on any file
    system that Spark supports. The codec can encode any text and is valid for the application's lifetime.
    """
    spark = docs.sparkSession
    directory, _, file_name = tokenizer_file.rpartition("/")
    vocabulary = Vocabulary(Folder(spark, directory or ".").read_text(file_name))
    pre_tokenizer = PreTokenizer(vocabulary.special)

    def count_words(chunk: pa.RecordBatch) -> Columns:
        return pre_tokenizer.split(chunk["text"])[0].value_counts().flatten()

    partial_counts_df = map_chunks(
        docs.select(_sanitize_utf8(text_column)),
        count_words,
        "word binary, count long",
        BATCH_BYTES,
    )
    short_words_df = partial_counts_df.filter(
        F.length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    with ScratchSpace(spark) as scratch:
        counts_df = scratch.store(
            short_words_df.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .filter("count > 1")
        )
        words = (
            most_frequent(counts_df, lexicon_words).toArrow()["word"].combine_chunks()
        )
    transducer_array = compile_transducer(
        dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
    )
    # Keep the file until the application ends, because executors added later also need to fetch it.
    lexicon_dir = ScratchFolder(spark, get_shared_dir(spark))
    lexicon_file = f"lexicon-{uuid.uuid4().hex}.bin"
    lexicon_dir.write_new(lexicon_file, transducer_array.tobytes())
    spark.sparkContext.addFile(f"{lexicon_dir.absolute_path()}/{lexicon_file}")
    return Codec(vocabulary, pre_tokenizer, lexicon_file)


def encode(
    docs: DataFrame, codec: Codec, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, without a shuffle.

    Null or empty text produces no tokens. Special tokens are not added, but those that appear literally
    in the text are mapped to their ids. Invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so duplicate rows and null ids need no special handling. Empty input produces
    no rows, and other columns are ignored.
    """
    encode_udf = text_udf(codec.encode, "array<int>", BATCH_BYTES)
    return docs.select(
        quoted(id_column), encode_udf(_sanitize_utf8(text_column)).alias("ids")
    )


def decode(
    encoded_df: DataFrame,
    codec: Codec,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's id and its decoded ``text``, including special tokens.

    Null arrays and null or unknown token ids produce no text. A truncated character decodes to U+FFFD.
    """
    decode_udf = text_udf(codec.vocabulary.decode, "string")
    return encoded_df.select(
        quoted(id_column), decode_udf(F.col(quoted(ids_column))).alias("text")
    )


def _sha256(texts: pa.Array) -> pa.Array:
    data, offsets = from_binary_array(texts)
    return pa.array(
        [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
    )


def round_trip(
    docs: DataFrame,
    codec: Codec,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Encode and decode in one task, returning each row's id, ``n_tokens``, two digests and optionally ``ids``.

    ``ids_sha256`` hashes the comma-separated decimal token ids, and ``decoded_sha256`` hashes the decoded text.
    """
    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    fields |= {"ids": "array<int>"} if with_ids else {}

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        hash_inputs = pc.binary_join(
            ids.cast(pa.list_(pa.string())), ","
        ), codec.vocabulary.decode(ids)
        columns = ids.value_lengths().cast(pa.int64()), *map(_sha256, hash_inputs), ids
        return pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    round_trip_udf = text_udf(
        encode_and_decode, ", ".join(map(" ".join, fields.items())), BATCH_BYTES
    )
    result_df = docs.select(
        F.col(quoted(id_column)).alias("id"),
        round_trip_udf(_sanitize_utf8(text_column)).alias("coded"),
    )
    return result_df.select(F.col("id").alias(id_column), "coded.*")
