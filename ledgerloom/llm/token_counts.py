"""Token counts through a cache of digests, so that a text is encoded once for each version of a tokenizer."""

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from ledgerloom.llm.corpus import (
    attach_texts,
    content_digest,
    whole_text,
    join_by_digest,
)
from ledgerloom.llm.scratch import scratch_tables
from ledgerloom.llm.words import apply_in_chunks
from ledgerloom.parameters import ParameterError
from ledgerloom.runtime import new_work_folder
from ledgerloom.sinks.batches import BatchLog

CACHE_SCHEMA = "tokenizer string, digest binary, n_bytes bigint, n_tokens bigint"
_ENCODE_BATCH_SIZE = 2**18


def _sentencepiece_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _tokenizers_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


_TOKENIZER_FORMATS = {
    ".model": (sentencepiece, _sentencepiece_counter),
    ".json": (tokenizers, _tokenizers_counter),
}


def get_tokenizer_path(name: str) -> str:
    """The path of a vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    cache: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text, without added special tokens or padding.

    ``tokenizer`` is a SentencePiece ``.model`` or a tokenizers ``.json`` file; executors get it by broadcast. Counts
    are looked up in ``cache`` by the digests of the tokenizer's version and of the normalised text. Each distinct
    miss is encoded once and appended in a batch that appears whole or not at all. Without a ``cache`` a new one is
    begun in the shared folder. Runs that overlap may both store a count; it is then read once.

    Normalising turns null into the empty text, which has 0 tokens, and mends broken UTF-8. Anything more would
    change the counts, so it is left to ``normalise``, whose result is then what is counted.
    """
    spark = documents.sparkSession
    path = Path(tokenizer)
    if path.suffix not in _TOKENIZER_FORMATS:
        raise ParameterError(
            f"Expected a tokenizer file ending in {' or '.join(_TOKENIZER_FORMATS)}, got {path.name}"
        )
    library, make_counter = _TOKENIZER_FORMATS[path.suffix]
    model = path.read_bytes()
    version = hashlib.sha256(
        f"{library.__name__} {library.__version__} ".encode() + model
    ).hexdigest()
    text = coalesce(normalise(whole_text()), lit("")) if normalise else whole_text()
    log = BatchLog(spark, cache or new_work_folder(spark, "token-counts"))

    def stored() -> DataFrame:
        return (
            log.read(CACHE_SCHEMA).filter(col("tokenizer") == version).drop("tokenizer")
        )

    with scratch_tables(spark) as save:
        digests = documents.select(content_digest(text).alias("digest")).distinct()
        misses = save(digests.join(stored(), "digest", "left_anti"))
        if not misses.isEmpty():
            counted = _compute_token_counts(
                attach_texts(misses, documents, text), make_counter, model
            )
            log.append(counted.select(lit(version).alias("tokenizer"), "*"))
    return join_by_digest(documents, text, stored().distinct())


def _compute_token_counts(
    texts: DataFrame, make_counter: Callable, model: bytes
) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_counter(shared.value)
        for batch in batches:
            yield apply_in_chunks(
                lambda piece: pa.array(count(piece.to_pylist()), pa.int64()),
                batch,
                piece_bytes=_ENCODE_BATCH_SIZE,
            )

    n_bytes = octet_length("text").cast("bigint")
    return texts.select(
        "digest", n_bytes.alias("n_bytes"), n_tokens("text").alias("n_tokens")
    )
