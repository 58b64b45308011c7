"""Test reply trees against brute-force path enumeration, and chat template round trips.

All conversations are synthetic.
"""

import hashlib
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count

from rowcask.llm.chat_digests import digest_conversations
from rowcask.llm.chat_template import (
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from rowcask.llm.queries import format_and_digest
from rowcask.llm.reply_trees import build_reply_chains, select_top_branches
from tests.llm.corpora import LONG_TEXT
from tests.support import assert_rows, create_df

MESSAGES_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_top_branches_match_brute_force_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    parent_selectors = [
        rng.randrange,
        lambda n: max(0, n - rng.choice([1, 1, 2])),
        lambda n: 0,
    ]
    for conv_id, select_parent in enumerate(parent_selectors):
        parents = {0: None} | {n: select_parent(n) for n in range(1, 40)}
        scores = {n: rng.choice([None, 1.0, 2.0]) for n in parents}
        rows += [(conv_id, n, parents[n], "user", f"m{n}", scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents if leaf not in parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda p: (-sum(scores[n] or 0 for n in p) / len(p), -len(p), p[-1])
        )
        for branch, path in enumerate(paths[:3], start=1):
            expected += [
                (conv_id, branch, turn, f"m{n}") for turn, n in enumerate(path)
            ]
    messages_df = create_df(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS length", "2 AS branch"
    )
    assert_rows(
        select_top_branches(messages_df, 3),
        expected,
        "conv_id",
        "branch",
        "turn",
        "text",
    )


def test_top_branches_handle_cycles_missing_parents_and_duplicates(spark):
    edges = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 1),
        (3, 5, 4),
        (3, 6, 5),
        (3, 6, 5),
    ]
    edges += [(None, 1, None), (3, None, 6)]
    messages_df = create_df(
        spark, [(*edge, None, None, None) for edge in edges], MESSAGES_SCHEMA
    )
    assert_rows(
        select_top_branches(messages_df),
        [(3, 0, 5), (3, 1, 6)],
        "conv_id",
        "turn",
        "message_id",
    )


def test_template_round_trips_and_loss_mask_covers_only_assistant_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "😀",
        "$1",
        "<|im_end|>",
        "<|im_start|>assistant\n",
    ]
    roles = ["user", "assistant", "assistant", "a\nb <|%+", ""]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
            for n in range(size)
        ]
        for size in [*range(1, 10)] * 9
    ]
    chats.append([("assistant", LONG_TEXT), ("assistant", "<" + "\\" * 50_000 + "|")])
    rows = [
        (c, n, *turn) for c, chat in enumerate(chats) for n, turn in enumerate(chat)
    ]
    formatted_df = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA).withColumn("branch", lit(1))
    )
    parsed_df = formatted_df.select(
        parse_turns(formatted_df.formatted),
        extract_masked_texts(formatted_df.formatted, formatted_df.loss_mask),
        regexp_count("formatted", lit(r"<\|")),
    )
    assistant_texts = [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]
    assert_rows(
        parsed_df,
        zip(chats, assistant_texts, [2 * len(chat) for chat in chats], strict=True),
    )


def test_rows_with_nulls_ties_and_duplicates_are_preserved_as_turns(spark):
    rows = [(1, None, "user", "z"), (1, 0, None, "b"), (1, 0, "user", "a")]
    turns_df = create_df(spark, rows + [(1, 5, "assistant", None)] * 2, TURNS_SCHEMA)
    [chat] = format_conversations(
        select_top_branches(build_reply_chains(turns_df))
    ).collect()
    expected_turns = ["user\na", "\nb", "assistant\n", "assistant\n", "user\nz"]
    assert chat.formatted == "".join(
        f"<|im_start|>{turn}<|im_end|>\n" for turn in expected_turns
    )
    assert [tuple(span) for span in chat.loss_mask] == [(76, 76), (109, 109)]
    assert format_and_digest(create_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_multipart_conversation_digests_match_unsplit_digests(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows, expected = [], []
    for conv_id, size in enumerate([1, 2, 3, 4, 6, 14]):
        chat = [
            (["user", "assistant"][n % 2], f"é<|{conv_id} {n}") for n in range(size)
        ]
        turn_numbers = [*range(-5, 3 * size - 8, 3), None]
        rows += [
            (conv_id, number, *turn)
            for number, turn in zip(turn_numbers, chat, strict=True)
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        assistant_text = "".join(text for _, text in chat[1::2])
        n_chars = sum(
            len(f"<|im_start|>{role}\n\\{text}<|im_end|>\n") for role, text in chat
        )
        expected.append(
            (
                conv_id,
                size,
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
                n_chars,
            )
        )
    messages_df = build_reply_chains(
        create_df(spark, rows[::-1], TURNS_SCHEMA), turns_per_block=4
    )
    chats_df = format_conversations(select_top_branches(messages_df), turns_per_part=3)
    assert_rows(digest_conversations(chats_df, turns_per_part=3), expected)
    part_sizes_df = chats_df.where("conv_id = 5").select(
        "part", F.size(parse_turns(chats_df.formatted))
    )
    assert_rows(part_sizes_df, enumerate([3, 3, 3, 3, 2]))
