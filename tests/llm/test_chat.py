"""Test branch selection against a reference traversal and chat formatting by round trip. All messages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from habitlens.limits import BROADCAST_ROWS
from habitlens.llm.chat import ChatTemplate, format_reply_trees, format_turn_log
from habitlens.llm.reply_trees import select_top_branches
from habitlens.runtime import create_small_df
from tests.helpers import get_query_plan, settings
from tests.llm.helpers import random_text, with_conflicting_columns

TEMPLATE = ChatTemplate()


def create_messages_df(spark, rows):
    schema = "conv_id long, message_id long, parent_id long, score double, role string, text string"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def collect_formatted_chats(formatted_df):
    text = F.col("formatted")
    turns = TEMPLATE.read_turns(text)
    masked = TEMPLATE.read_masked(text, F.col("loss_spans"))
    return sorted(formatted_df.select("conv_id", "branch", turns, masked).collect())


@pytest.mark.usefixtures("nothing_fits")
def test_top_branches_match_reference_traversal(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, lookback in enumerate([1, 3, 30]):
        parents = {
            n: rng.randrange(max(n - lookback, 0), n) if n else None for n in range(30)
        }
        scores = {n: float(rng.randint(0, 3)) for n in parents}
        rows += [(conv_id, n, parents[n], scores[n], "user", "") for n in parents]
        paths = {None: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
        means = {
            n: sum(map(scores.get, paths[n])) / len(paths[n])
            for n in parents.keys() - parents.values()
        }
        for branch, (_, leaf) in enumerate(
            sorted((-mean, n) for n, mean in means.items())[:3], start=1
        ):
            expected += [
                (conv_id, branch, means[leaf], n, turn)
                for turn, n in enumerate(paths[leaf])
            ]

    assert sorted(
        select_top_branches(create_messages_df(spark, rows), n_branches=3).collect()
    ) == sorted(expected)


def test_handles_orphans_cycles_duplicates_and_null_ids(spark):
    rows = [
        (1, 1, None, None, "user", "question"),
        *[(1, 2, 1, float("nan"), "assistant", "poor")] * 2,
        (1, 3, 1, 2.0, "assistant", "good"),
        (2, 5, 4, 0.0, None, None),
        (3, 1, 2, 9.0, "user", "round"),
        (3, 2, 1, 9.0, "user", "and round"),
        (3, 3, 2, 9.0, "user", "below the cycle"),
        (4, None, None, 0.0, "user", "no id"),
        (None, 1, None, 0.0, "user", "no conversation"),
    ]
    assert collect_formatted_chats(
        format_reply_trees(create_messages_df(spark, rows), n_branches=None)
    ) == [
        (1, 1, [("user", "question"), ("assistant", "good")], ["good"]),
        (1, 2, [("user", "question"), ("assistant", "poor")], ["poor"]),
        (2, 1, [("", "")], []),
    ]


def test_read_masked_scales_to_very_long_conversation(spark):
    n_turns = 30_000
    answer = "\ufeff🙂 " + "é" * 60
    turn = f"{TEMPLATE.open_role}assistant{TEMPLATE.open_text}{answer}{TEMPLATE.close_turn}"
    starts = range(turn.index(answer), n_turns * len(turn), len(turn))
    spans = [{"start": start, "end": start + len(answer)} for start in starts]
    chat_df = create_small_df(
        spark,
        [(turn * n_turns, spans)],
        "formatted string, spans array<struct<start int, end int>>",
    )
    assert (
        chat_df.select(
            TEMPLATE.read_masked(F.col("formatted"), F.col("spans"))
        ).first()[0]
        == [answer] * n_turns
    )


def test_delimiters_in_text_and_role_are_escaped_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.marks,
        *(delimiter[1:] for delimiter in TEMPLATE.marks),
        "<",
        "[",
        "\\",
        "\\",
        "\n",
        "$1",
        "🙂",
    ]
    texts = [
        "",
        random_text(30_000),
        *("".join(rng.choices(fragments, k=12)) for _ in range(400)),
    ]
    turns = [
        (rng.choice(["user", "assistant", "assistant", texts[-1]]), text)
        for text in texts
    ]
    rows = [(i // 67, i, *turn) for i, turn in enumerate(turns)]

    formatted_df = format_turn_log(create_turns_df(spark, rng.sample(rows, len(rows))))

    conversations = [turns[start : start + 67] for start in range(0, len(turns), 67)]
    assert collect_formatted_chats(formatted_df) == [
        (conv_id, 1, conv, [text for role, text in conv if role == "assistant"])
        for conv_id, conv in enumerate(conversations)
    ]
    all_text = "".join(row.formatted for row in formatted_df.collect())
    assert [all_text.count(delimiter) for delimiter in TEMPLATE.marks] == [
        len(turns)
    ] * 3 + [0] * 3
    assert not any(
        node in get_query_plan(formatted_df)
        for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    (row,) = format_turn_log(create_turns_df(spark, rows)).collect()
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert row.formatted == "".join(
        f"<|role|>{role}<|text|>{text}</s>" for role, text in turns
    )
    assert row.loss_spans == [(75, 75), (104, 104)]


def test_log_too_large_to_broadcast_gives_same_result_with_one_shuffle(spark):
    rng = random.Random(0)
    choices = (
        [None, 1, 2],
        [None, 0, 1, 5],
        [None, "user", "assistant"],
        [None, "", "a", "</s>"],
    )
    turns_df = create_turns_df(
        spark, [tuple(map(rng.choice, choices)) for _ in range(20)]
    )
    expected = sorted(format_turn_log(turns_df).collect())

    with settings(
        spark, {BROADCAST_ROWS.setting: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        formatted_df = format_turn_log(turns_df)
        assert get_query_plan(formatted_df).count("hashpartitioning(") == 1
        assert sorted(formatted_df.collect()) == expected


def test_splitting_conversation_into_parts_preserves_turns_and_order(spark):
    turns = [("assistant" if i % 2 else "user", f"</s>{i}") for i in range(4)]
    expected = [(1, 0, turns[:3], ["</s>1"]), (1, 1, turns[3:], ["</s>3"])]
    log_df = create_turns_df(
        spark,
        [
            (None, 0, "user", "no conversation"),
            *((1, n, *turn) for n, turn in enumerate(turns)),
        ],
    )
    tree_df = create_messages_df(
        spark, [(1, n, n - 1, 0.0, *turn) for n, turn in enumerate(turns)]
    )

    for parts_df in (
        format_turn_log(log_df, turns_per_part=3),
        format_reply_trees(tree_df, turns_per_part=3),
    ):
        assert parts_df.columns == [
            "conv_id",
            "part",
            "branch",
            "score",
            "formatted",
            "loss_spans",
        ]
        assert (
            collect_formatted_chats(parts_df.withColumn("branch", F.col("part")))
            == expected
        )
    with pytest.raises(ValueError, match="one turn"):
        format_turn_log(log_df, turns_per_part=0)


def test_empty_input_returns_no_conversations(spark):
    assert format_reply_trees(create_messages_df(spark, [])).collect() == []
    assert format_turn_log(create_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("close_turn", ["<", "<|role|>x", "a<b", "\\n"])
def test_rejects_delimiters_that_cannot_be_escaped(close_turn):
    with pytest.raises(ValueError, match="mark"):
        ChatTemplate(close_turn=close_turn)
