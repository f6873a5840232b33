import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pathcredit.llm.packing import (
    SequenceLimits,
    dot_product_packing,
    pack_examples,
    assemble_sequences,
)
from pathcredit.llm.tokens import ID_TYPE, Encoder, conversation_examples, token_pieces
from tests.helpers import create_df
from tests.llm.texts import (
    collect_row_counts,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    "",
    " \n",
    "It's  a DOG's\tlife, isn't it?",
    "İstanbul ΟΔΟΣ é ́x",
    "a b   c",
    "x<|endoftext|>y 123 \x00\x1c 🙂🙂",
    "漢字 かな",
    "<|ENDOFTEXT|> J\u030c. a., b.. . , É,",
    generate_text(1, 4000),
]
EXAMPLES_SCHEMA = "id long, length long, answer long, offset string"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encoder = Encoder(tokenizer.to_str())
    assert encoder.is_wordwise == name.startswith("word")
    for texts in (TEXTS, TEXTS[:2], TEXTS[::-1]):
        encoded = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encoder_matches_tokenizer_for_letters_before_period_or_comma(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    letters = filter(str.isalpha, map(chr, [*range(0x2000), *range(0xFB00, 0xFC00)]))
    texts = [f"a{letter}. {letter}," for letter in letters]
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = [*enumerate(TEXTS), (None, None)]
    chunks_df = token_pieces(documents(spark, rows), path, 64, end_id=1)
    packed_df = pack_examples(chunks_df, ["doc_id", "start"], SequenceLimits(64, 8, 64))
    token_ids = {
        row[0]: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df, 64).collect()
    }
    assert {len(ids) for ids in token_ids.values()} == {64}
    actual = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        actual[chunk.doc_id] += token_ids[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ].tolist()
    encode = Tokenizer.from_file(path).encode
    assert actual == {
        i: [*encode(text or "", add_special_tokens=False).ids, 1] for i, text in rows
    }


def test_loss_mask_covers_only_assistant_turns(spark, tokenizer_dir, hot_keys):
    # Synthetic chat turns.
    turns = [
        *(
            (1, n, ("user", "assistant")[n % 2], generate_text(n, n % 9))
            for n in range(60)
        ),
        (2, None, None, None),
        *[(2, 0, "assistant", "Yes.")] * 2,
        (None, 5, "user", "Anyone?"),
    ]
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    encode = Tokenizer.from_file(path).encode
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        token_ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        expected[conv_id] += [(token, role == "assistant") for token in token_ids]

    turns_df = with_conflicting_columns(
        create_df(spark, "conv_id long, turn int, role string, text string", turns)
    )
    examples_df = conversation_examples(turns_df, path, 16, end_id=1)
    actual = defaultdict(list)
    limits = SequenceLimits(48, 4, 20)
    packed_df = pack_examples(
        examples_df, ["conv_id", "start"], limits, loss_tokens="loss_tokens"
    )
    for example in packed_df.orderBy("start").collect():
        spans = example.loss_spans
        loss_mask = [
            any(start <= i < end for start, end in spans) for i in range(example.length)
        ]
        assert sum(loss_mask) == example.loss_tokens
        actual[example.conv_id] += zip(
            np.frombuffer(example.ids, ID_TYPE), loss_mask, strict=True
        )
    assert actual == expected
    assert (
        max(
            dict(packed_df.groupBy("sequence_id").sum("loss_tokens").collect()).values()
        )
        <= 20
    )


def test_packing_is_efficient_and_respects_all_limits(spark):
    # Synthetic instruction and answer lengths.
    rng = random.Random(0)
    lengths = [rng.randint(5, 300) for _ in range(900)]
    rows = [(i, n, rng.randint(0, n), "theirs") for i, n in enumerate(lengths)]
    rows += [(None, None, None, None), (-1, 9000, 1, None), *[(7, 40, 20, None)] * 300]
    examples_df = with_conflicting_columns(create_df(spark, EXAMPLES_SCHEMA, rows))
    limits = SequenceLimits(1024, 9, 500)

    def pack(df):
        return pack_examples(
            df, ["id"], limits, loss_tokens="answer", shard_examples=500
        )

    packed_df = pack(examples_df)
    assert collect_row_counts(packed_df, "id", "length", "kept") == collect_row_counts(
        examples_df, "id", "length", "kept"
    )
    bins = defaultdict(list)
    for row in packed_df.orderBy("offset", "length").collect():
        assert row.offset == sum(
            previous.length or 0 for previous in bins[row.sequence_id]
        )
        bins[row.sequence_id].append(row)
    for bin_rows in bins.values():
        assert (
            len(bin_rows) == 1
            or sum(row.length or 0 for row in bin_rows) <= limits.tokens
        )
        assert sum(row.answer or 0 for row in bin_rows) <= limits.loss_tokens
        assert len(bin_rows) <= limits.segments
    assert len(bins) <= 1.2 * sum(row[2] or 0 for row in rows) / limits.loss_tokens

    unique_df = examples_df.filter("id > 7")
    placement_columns = ("id", "sequence_id", "offset")
    assert collect_row_counts(
        pack(unique_df), *placement_columns
    ) == collect_row_counts(pack(unique_df.repartition(5)), *placement_columns)


def test_complementary_examples_are_paired():
    demands = np.array([[7, 1, 1]] * 4 + [[3, 1, 3]] * 4).T
    bins, _ = dot_product_packing(demands, np.array([10, 4, 4]))
    assert sorted(bins[:4]) == sorted(bins[4:]) == [0, 1, 2, 3]


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    chunks_df = token_pieces(
        documents(spark, []), f"{tokenizer_dir}/word_bpe_49k.json", 64, 1
    )
    assert pack_examples(chunks_df, ["doc_id"]).count() == 0
