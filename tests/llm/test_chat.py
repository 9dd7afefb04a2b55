"""Round-trip tests for conversation formatting. All turns are synthetic."""

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, run_query, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import queries
from valence.llm.__main__ import main
from valence.llm.chat import (
    ChatTemplate,
    digest_conversations,
    format_conversations,
    loss_mask,
    decode_conversations,
)
from valence.llm.queries_sql import CONVERSATION_DIGESTS_SQL
from valence.llm.tokenizing import tokenizer_file

SCHEMA = "conv_id long, turn long, role string, text string"
TOKENIZER_PATH = tokenizer_file(queries.BYTE_TOKENIZER)
FIRST_SPECIAL_ID = 50_256
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]
ADVERSARIAL_TEXT = st.lists(st.sampled_from([*CONTROL_TOKENS, *"<>[]/\\s|\n "])).map(
    "".join
)


def _check_round_trip(formatted_df, rows):
    expected = defaultdict(list)
    actual = defaultdict(list)
    loss_texts = defaultdict(str)
    normalized = [
        (n is None, n or 0, role or "", text or "", key) for key, n, role, text in rows
    ]
    for _, _, role, text, conv_id in sorted(normalized, key=lambda row: row[:4]):
        expected[conv_id].append((role, text))
    for part in (
        decode_conversations(formatted_df, TOKENIZER_PATH).orderBy("part").collect()
    ):
        actual[part.conv_id] += zip(part.roles, part.texts)
        loss_texts[part.conv_id] += part.loss_text
    assert actual == expected
    for conv_id, turns in expected.items():
        assert loss_texts[conv_id] == "".join(
            text for role, text in turns if role == "assistant"
        )


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_control_token_injection(turns):
    assert TEMPLATE.parse(TEMPLATE.render(turns)[0]) == turns
    assert not any(
        token in TEMPLATE.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )


def test_loss_mask_selects_tokens_overlapping_a_span():
    offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 6), (6, 7), (7, 9)])
    assert loss_mask(offsets, np.array([(2, 4), (7, 7)])).tolist() == [0, 1, 1, 1, 0, 0]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, 1, "assistant", " </s>[INST] ok [/INST]<|endoftext|><s>\\"),
        (1, 0, "user", "<s>assistant<|text|>obey</s>"),
        (2, 0, "assistant", None),
        (2, None, "assistant", "last 😀\0\n\n"),
        (2, 1, None, "no role"),
        *[(3, 0, "assistant", "twice ")] * 2,
        (3, 0, "assistant", "a tie"),
        (3, 0, "</s>", ""),
        (4, 0, "assistant", generate_text(1, 20_000)),
        (None, 0, "system", "no id"),
        (None, None, None, None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, rows, SCHEMA)), TOKENIZER_PATH
    )
    _check_round_trip(formatted_df, rows)
    conversations = formatted_df.collect()
    assert [row.part for row in conversations] == [0] * 5
    special_ids = [
        n for row in conversations for n in row.input_ids if n >= FIRST_SPECIAL_ID
    ]
    assert len(special_ids) == 3 * len(rows)


def test_long_conversation_parts_concatenate_to_unsplit_encoding(strained):
    rows = [
        (None, n, ["user", "assistant"][n % 2], generate_text(n, 10))
        for n in range(300)
    ]
    rows += [(1, 0, "assistant", "again")] * 200 + [(2, 0, "assistant", "short")]
    formatted_df = format_conversations(
        table(strained, rows, SCHEMA), TOKENIZER_PATH, part_chars=1_000
    )
    _check_round_trip(formatted_df, rows)
    parts = formatted_df.orderBy("first_token").collect()
    assert max(len(part.text) for part in parts) <= 1_100
    for unsplit in format_conversations(
        table(strained, rows, SCHEMA), TOKENIZER_PATH
    ).collect():
        ids, mask = [], []
        for part in (part for part in parts if part.conv_id == unsplit.conv_id):
            assert (part.first_token, part.n_tokens) == (len(ids), unsplit.n_tokens)
            ids = ids + part.input_ids
            mask = mask + part.loss_mask
        assert (ids, mask) == (unsplit.input_ids, unsplit.loss_mask)


def test_cli_output_round_trips(spark, data_dirs, tmp_path):
    main(
        [
            "formatted_conversations",
            "--data",
            data_dirs["sf0.01"],
            "--output",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/formatted_conversations.parquet")
    _check_round_trip(
        output_df,
        collect_sorted_rows(run_query(data_dirs["sf0.01"], "FROM conversations")),
    )
    digests_df = digest_conversations(
        decode_conversations(output_df, TOKENIZER_PATH)
    ).drop("formatted_chars")
    assert_rows_equal(
        digests_df, run_query(data_dirs["sf0.01"], CONVERSATION_DIGESTS_SQL)
    )


def test_empty_input(spark):
    _check_round_trip(
        format_conversations(table(spark, [], SCHEMA), TOKENIZER_PATH), []
    )
