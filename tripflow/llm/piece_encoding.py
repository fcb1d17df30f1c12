"""SentencePiece encoding and decoding on the multithreaded backend of the ``tokenizers`` library.

If the model encodes words independently of context, the words in each batch are deduplicated first. Each distinct
word is encoded, verified against SentencePiece and decoded once, giving the same result for a fraction of the work.
"""

import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tripflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    split_by_weight,
    split_texts_by_bytes,
    unpack_binary,
)
from tripflow.llm.piece_model import BYTE, CONTROL, SPACE_MARKER, PieceModel
from tripflow.llm.tables import text_or_empty

MODEL_NAME = "piece_bpe_32k.model"
THREADS = 2

_BATCH_BYTES = 8 << 20
_BATCH_TOKENS = 3 << 20
_CALL_BYTES = 1 << 17
_WORDS_PER_LINE = 32


class PieceCodec:
    """Batch encoder and decoder for one model. The first codec in a process sets the backend's thread pool size."""

    def __init__(self, model_bytes: bytes, num_threads: int = THREADS):
        os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
        model = PieceModel.parse(model_bytes)
        self._threads = num_threads
        self._tokenizer = model.tokenizer()
        self._original = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self._by_word = model.encodes_words_apart()
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._bytes = np.array(
            [
                (
                    1
                    if piece.kind == BYTE
                    else len(piece.text.replace(SPACE_MARKER, " ").encode())
                )
                for piece in model.pieces
            ]
        )

    def encode(
        self, texts: pa.Array, verify: bool = True
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Encode non-null texts and return their token ids and a mask of detected mismatches with SentencePiece."""
        if not self._by_word:
            return self._encode_whole(texts, verify)
        words, text_offsets = _split_words_with_spaces(texts)
        word_token_ids, word_mismatches = self._encode_words(words.dictionary, verify)
        ids = word_token_ids.take(words.indices)
        cumulative_mismatches = lengths_to_offsets(
            word_mismatches[words.indices.to_numpy()]
        )
        return (
            to_list_array(ids.offsets.to_numpy()[text_offsets], ids.values),
            np.diff(cumulative_mismatches[text_offsets]) > 0,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids, skipping control tokens. Raises ValueError for out-of-vocabulary ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._bytes):
            raise ValueError(f"Token ids must lie between 0 and {len(self._bytes) - 1}")
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if len(control_positions := np.flatnonzero(self._is_control[ids])):
            ids = np.delete(ids, control_positions)
            offsets = offsets - np.searchsorted(control_positions, offsets)
        if not self._by_word:
            return self._decode_whole(ids, offsets)
        words, text_offsets = _dictionary_encode_runs(
            ids, np.append(self._opens_word[ids], True), offsets
        )
        decoded = self._decode_whole(*unpack_binary(words.dictionary, ids.dtype))
        return pc.binary_join(
            to_list_array(text_offsets, decoded.take(words.indices)), " "
        )

    def _encode_whole(
        self, texts: pa.Array, verify: bool
    ) -> tuple[pa.ListArray, np.ndarray]:
        chunks = [np.empty(0, np.int32)]
        lengths = []
        mismatches = np.zeros(len(texts), bool)
        for chunk_slice in split_texts_by_bytes(texts, _CALL_BYTES):
            strings = texts[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            if verify:
                mismatches[chunk_slice] = list(
                    map(
                        list.__ne__,
                        ids,
                        self._original.encode(strings, num_threads=self._threads),
                    )
                )
            chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
            lengths.extend(map(len, ids))
        return (
            to_list_array(lengths_to_offsets(lengths), np.concatenate(chunks)),
            mismatches,
        )

    def _encode_words(
        self, words: pa.Array, verify: bool
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Encode words batched into lines to reduce per-call overhead, then split the ids by word byte offsets."""
        word_bytes, word_offsets = unpack_binary(words, np.uint8)
        is_line_start = np.arange(len(words)) % _WORDS_PER_LINE == 0
        # Start a new line after trailing spaces, which would otherwise merge with the next word's leading spaces.
        is_line_start[1:] |= word_bytes[word_offsets[1:-1] - 1] == ord(" ")
        lines = pack_binary(word_bytes, word_offsets[np.append(is_line_start, True)])
        ids, mismatches = self._encode_whole(
            pc.binary_replace_slice(lines, 0, 1, "").view(pa.string()), verify
        )
        token_offsets = lengths_to_offsets(self._bytes[ids.values.to_numpy()])
        return (
            to_list_array(np.searchsorted(token_offsets, word_offsets), ids.values),
            mismatches[np.cumsum(is_line_start) - 1],
        )

    def _decode_whole(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for chunk_slice in split_by_weight(
            np.diff(offsets), _CALL_BYTES // ids.itemsize
        ):
            chunk_ids = ids[
                offsets[chunk_slice.start] : offsets[chunk_slice.stop]
            ].tolist()
            chunk_offsets = (
                offsets[chunk_slice.start : chunk_slice.stop + 1]
                - offsets[chunk_slice.start]
            ).tolist()
            texts = self._tokenizer.decode_batch(
                [chunk_ids[start:stop] for start, stop in pairwise(chunk_offsets)],
                False,
            )
            chunks.append(pa.array(texts, pa.string()))
        return pa.concat_arrays(chunks)


def read_model_file(spark: SparkSession, path: str | None = None) -> bytes:
    """Read and validate a model from any Spark-supported file system. Defaults to ``MODEL_NAME`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a SentencePiece model, or name its folder in TOKENIZER_DIR"
            )
        with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME), "rb") as file:
            model_bytes = file.read()
    else:
        model_bytes = bytes(spark.read.load(path, format="binaryFile").first().content)
    PieceModel.parse(model_bytes)
    return model_bytes


def encode_texts(
    documents_df: DataFrame,
    model_bytes: bytes,
    verify: bool = True,
    num_threads: int = THREADS,
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding token_ids and n_tokens without a shuffle.

    With ``verify``, parity indicates whether the ids match SentencePiece's, and round_trip whether they decode to
    the exact input text; otherwise both are null. The round trip may fail if the model normalises the text or the
    text contains the space marker U+2581. Null or empty text yields no tokens. Rows are never dropped or merged,
    existing columns with any of the four output names are overwritten, and empty input returns an empty DataFrame.
    """

    @arrow_udf(
        "token_ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_bytes, num_threads)
        for batch in batches:
            for texts in (
                batch[chunk_slice].cast(pa.string())
                for chunk_slice in split_texts_by_bytes(batch, _BATCH_BYTES)
            ):
                ids, mismatches = codec.encode(texts, verify)
                null_checks = [pa.nulls(len(texts), pa.bool_())] * 2
                checks = (
                    [pa.array(~mismatches), pc.equal(codec.decode(ids), texts)]
                    if verify
                    else null_checks
                )
                yield pa.StructArray.from_arrays(
                    [ids, ids.value_lengths().cast(pa.int64()), *checks], output_columns
                )

    output_columns = ["token_ids", "n_tokens", "parity", "round_trip"]
    encoded = encode(make_valid_utf8(text_or_empty()))
    return documents_df.withColumns({name: encoded[name] for name in output_columns})


def decode_tokens(
    encoded_df: DataFrame, model_bytes: bytes, num_threads: int = THREADS
) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column. A null or empty list decodes to an empty string."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model_bytes, num_threads)
        for batch in batches:
            for chunk_slice in split_by_weight(
                batch.value_lengths().fill_null(0).to_numpy(), _BATCH_TOKENS
            ):
                yield codec.decode(batch[chunk_slice])

    return encoded_df.withColumn("text", decode(col("token_ids").cast("array<int>")))


def _split_words_with_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, keeping leading spaces, and return the dictionary-encoded words and per-text offsets.

    The first word of each text gets the model's dummy prefix space, and the last word keeps its trailing spaces.
    """
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(normalized, ""),
        normalized,
        pc.binary_join_element_wise(" ", normalized, ""),
    )
    text_bytes, offsets = unpack_binary(prefixed, np.uint8)
    is_space = text_bytes == ord(" ")
    is_word_start = np.zeros(len(text_bytes) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[
        offsets[:-1] + pc.binary_length(pc.ascii_rtrim(prefixed, " ")).to_numpy()
    ] = False
    return _dictionary_encode_runs(text_bytes, is_word_start, offsets)


def _dictionary_encode_runs(
    values: np.ndarray, is_run_start: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``values`` at run starts and ``offsets``; return dictionary-encoded runs and the offsets as run indices."""
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return pack_binary(values, run_offsets).dictionary_encode(), np.searchsorted(
        run_offsets, offsets
    )
