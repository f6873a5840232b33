"""Tokenize documents and conversations and split them into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from pathcredit.llm import arrays, corpus
from pathcredit.operators.ordered import OrderedGroups, total
from pathcredit.operators.skew import find_hot_keys

ID_TYPE = np.dtype("<u4")

_WORDS = arrays.build_translation_table(arrays.WHITE_SPACE, lower_case=False)
_VOCABULARY_BYTES = (
    40 << 20
)  # size of a text batch whose distinct words are encoded together
_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 256
_CACHE_BYTES = 32 << 20  # size limit for cached words and their token ids
_PROBE_TEXT = " It's 42 °C,\tsaid  Zoë.\n\nThe END, or (2.0) not. \r\n"


class Encoder:
    """Produces the same ids as tokenizing full texts, but encodes each distinct word only once.

    This works for tokenizers that lowercase, drop whitespace and split letters from punctuation.
    Other tokenizers are detected with a probe text and fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self.is_wordwise = (
            next(self._by_words(pa.array([_PROBE_TEXT])))
            == self._ids(_PROBE_TEXT).tobytes()
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if self.is_wordwise:
            return self._by_words(texts)
        return (self._ids(text.as_py()).tobytes() for text in texts)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _by_words(self, texts: pa.Array) -> Iterator[bytes]:
        chunk_offsets, chunk_words = [], []
        for chunk in arrays.split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
        ):
            words = arrays.Words(arrays.to_utf8_bytes(chunk["text"]), _WORDS)
            chunk_offsets.append(words.bounds)
            chunk_words.append(words.strings().cast(pa.string()))
        dict_encoded = pc.dictionary_encode(pa.concat_arrays(chunk_words))
        del chunk_words
        ids = self._of_words(dict_encoded.dictionary)
        indices = dict_encoded.indices
        for offsets in chunk_offsets:
            ids_per_text = pa.LargeListArray.from_arrays(
                offsets, ids.take(indices[: offsets[-1]])
            )
            yield from pc.binary_join(ids_per_text, b"").to_pylist()
            indices = indices[offsets[-1] :]

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Encode words, reusing a stem's ids across ASCII case and a trailing period or comma."""
        prefixes = pc.utf8_slice_codeunits(words, 0, -1)
        last_chars = pc.utf8_slice_codeunits(words, -1)
        can_split = pc.and_(
            pc.utf8_is_alpha(prefixes), pc.is_in(last_chars, pa.array([".", ","]))
        )
        last_letters = pc.utf8_slice_codeunits(prefixes, -1)
        merging_letters = filter(
            self._joins_marks, pc.unique(last_letters.filter(can_split)).to_pylist()
        )
        can_split = pc.and_not(
            can_split, pc.is_in(last_letters, pa.array(merging_letters, pa.string()))
        )
        stems = pc.if_else(can_split, prefixes, words)
        punctuation = pc.if_else(can_split, last_chars, "")
        stems = pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems)
        ids = self._of_each(pa.concat_arrays([stems, punctuation]))
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _joins_marks(self, letter: str) -> bool:
        """Check if a letter merges with punctuation, as İ does by normalizing to end in an accent."""
        return not np.array_equal(self._ids(f"{letter}."), self._ids(f"{letter} ."))

    def _of_each(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding only the words that are not cached."""
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._known, words]))
        uncached = dict_encoded.dictionary[len(self._known) :]
        indices = dict_encoded.indices[len(self._known) :]
        is_alpha = pc.utf8_is_alpha(uncached).to_numpy(zero_copy_only=False)
        order = np.argsort(is_alpha, kind="stable")
        encoded = [self._known_ids[:0]]
        for start in range(0, len(order), _WORDS_PER_CALL):
            batch_indices = order[start : start + _WORDS_PER_CALL]
            encoded.append(
                self._of_few(
                    uncached.take(batch_indices).to_pylist(),
                    is_alpha[batch_indices].all(),
                )
            )
        ids = pa.concat_arrays(
            [self._known_ids, pa.concat_arrays(encoded).take(np.argsort(order))]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(indices)

    def _of_few(self, words: list[str], all_alpha: bool) -> pa.Array:
        """Encode a batch, joining alphabetic words for speed if end-of-word tokens delimit them."""
        word_ends: Sequence[int] = ()
        if all_alpha and self._ends_word.any():
            ids = self._ids(" ".join(words))
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            word_ends = np.searchsorted(
                encoding.word_ids, np.arange(len(words)), "right"
            )
        offsets = np.append(0, word_ends * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of up to ``max_length`` ids.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, which is broadcast to the executors.
    Returns ``doc_id``, ``text_hash``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the latter
    as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every
    row is encoded, including duplicates and rows with a null id. Other columns are ignored.
    """
    return _tokenize_and_split(
        corpus.select_texts(docs), tokenizer_file, max_length, end_id
    )


def conversation_examples(
    turns: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize each conversation in turn order and split into chunks of up to ``max_length`` ids.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``end_id`` is appended to each turn.
    Returns ``conv_id``, ``start``, ``length``, ``ids``, and the ``loss_tokens`` and ``loss_spans``
    of the ``loss_role`` turns. Null ids form one conversation and a null turn sorts first. Turns
    with the same number are all kept, ordered by role and text hash. Null text is treated as empty.
    """
    text = corpus.text_or_empty("text")
    sort_key = struct("turn", "role", xxhash64(text), monotonically_increasing_id())
    keyed_turns = turns.select(struct("conv_id"), sort_key, text).toDF(
        "talk", "place", "text"
    )
    chunks = corpus.stored(
        _tokenize_and_split(keyed_turns, tokenizer_file, max_length, end_id)
    )
    bytes_per_id = ID_TYPE.itemsize
    return (
        OrderedGroups.of(chunks, find_hot_keys(chunks, ["talk"]), ["place", "start"])
        .before(first=total(col("length")))
        .rows()
        .withColumn("start", expr(f"first - first % {max_length}"))
        .withColumn(
            "start", expr(f"explode(sequence(start, first + length - 1, {max_length}))")
        )
        .withColumn("low", expr("greatest(first - start, 0)"))
        .withColumn("high", expr(f"least(first + length - start, {max_length})"))
        .withColumn(
            "ids", expr(f"substring(ids, 1 + {bytes_per_id} * (start + low - first))")
        )
        .withColumn("ids", expr(f"substring(ids, 1, {bytes_per_id} * (high - low))"))
        .withColumn("loss", when(col("place.role") == loss_role, struct("low", "high")))
        .groupBy("talk", "start")
        .agg(
            expr("max(high) AS length"),
            expr("nvl(sum(loss.high - loss.low), 0) AS loss_tokens"),
            expr("sort_array(collect_list(loss)) AS loss_spans"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY low) AS ids"),
        )
        .select("talk.conv_id", "start", "length", "loss_tokens", "loss_spans", "ids")
    )


def _tokenize_and_split(
    df: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Return one row per token chunk of each ``text``, keeping the other input columns."""
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_state = df.sparkSession.sparkContext.broadcast({"definition": definition})
    chunk_columns = ("0L AS start", "0L AS length", "0L AS doc_tokens", "X'' AS ids")
    schema = df.drop("text").selectExpr("*", *chunk_columns).schema
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize

    def tokenize_partition(batches: arrays.Batches) -> Iterator[tuple]:
        # Workers reuse their copy of a broadcast across tasks, so cache the encoder on it.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in arrays.split_batches_by_bytes(batches, "text", _VOCABULARY_BYTES):
            passthrough_rows = arrays.records([batch.drop_columns("text")])
            for row, ids in zip(passthrough_rows, encoder.encode(batch["text"])):
                ids += end_bytes
                for start in range(0, len(ids) // bytes_per_id, max_length):
                    chunk = ids[
                        start * bytes_per_id : (start + max_length) * bytes_per_id
                    ]
                    yield *row.values(), start, len(chunk) // bytes_per_id, len(
                        ids
                    ) // bytes_per_id, chunk
        pa.default_memory_pool().release_unused()  # free memory, since the worker may now sit idle

    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: arrays.to_batches(tokenize_partition(batches), arrow_schema),
        schema,
    )
