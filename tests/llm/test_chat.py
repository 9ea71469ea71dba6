"""Tests for chat formatting. All messages are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.llm.chat import ReplyTrees, ChatTemplate, format_reply_trees
from tests.llm.support import documents, uses_python_udf

NUMBER, TEXT = pa.int64(), pa.string()
MESSAGE_SCHEMA = pa.schema(
    {"tree_id": NUMBER, "message_id": NUMBER, "parent_id": NUMBER}
    | {"role": TEXT, "text": TEXT, "score": pa.float64()}
)
TURN_SCHEMA = pa.schema({"conv_id": NUMBER, "turn": NUMBER, "role": TEXT, "text": TEXT})


def build_trees_from_messages(spark, rows: list[tuple]) -> ReplyTrees:
    return ReplyTrees.of_messages(documents(spark, rows, MESSAGE_SCHEMA))


def build_trees_from_turns(spark, rows: list[tuple]) -> ReplyTrees:
    return ReplyTrees.of_turns(documents(spark, rows, TURN_SCHEMA))


def decode_conversations(
    conversations_df, template: ChatTemplate = ChatTemplate()
) -> dict:
    """Map each (tree_id, branch) to its parsed turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    loss_text = template.masked_text(formatted, F.col("loss_spans"))
    rows = conversations_df.select(
        "tree_id", "branch", template.parse(formatted), loss_text
    ).collect()
    return {
        (tree_id, branch): (list(map(tuple, turns)), loss_text)
        for tree_id, branch, turns, loss_text in rows
    }


def with_loss_text(turns: list[tuple]) -> tuple:
    return turns, "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize("branches", [2, None])
def test_paths_match_reference_traversal(as_if_large, branches):
    rng, rows, expected = random.Random(1), [], {}
    for tree_id, size in enumerate([1, 2, 12, 40]):
        paths, parent_ids = {None: []}, set()
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(message_id - 8, 0), message_id)
                if message_id
                else None
            )
            role = ["user", "assistant"][len(paths[parent_id]) % 2]
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    role,
                    f"é {message_id}",
                    float(rng.randint(0, 2)),
                )
            )
            paths[message_id] = [*paths[parent_id], rows[-1]]
            parent_ids.add(parent_id)
        leaf_paths = [
            path for node_id, path in paths.items() if node_id not in parent_ids
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(m[5] for m in path) / len(path),
                -len(path),
                path[-1][1],
            )
        )
        for branch, path in enumerate(leaf_paths[:branches], 1):
            expected[tree_id, branch] = with_loss_text(
                [message[3:5] for message in path]
            )
    conversations_df = format_reply_trees(
        build_trees_from_messages(as_if_large, rows), branches=branches
    )
    assert decode_conversations(conversations_df) == expected
    assert not uses_python_udf(conversations_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|go|>", "<|as|>", "<|is|>", "<|.|>")]
)
def test_control_tokens_in_text_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *vars(template).values(),
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "😀",
        "<\\/s>",
    ]
    turns = {
        tree_id: [
            (
                rng.choice(["user", "assistant", fragments[2]]),
                "".join(rng.choices(fragments, k=size)),
            )
            for size in (6, 0, 1, 6)
        ]
        for tree_id in range(60)
    }
    turns[60] = [("assistant", "long </s>" * 100_000)]
    rows = [
        (tree_id, n, *turn)
        for tree_id in turns
        for n, turn in enumerate(turns[tree_id])
    ]
    conversations_df = format_reply_trees(build_trees_from_turns(spark, rows), template)
    assert decode_conversations(conversations_df, template) == {
        (n, 1): with_loss_text(turns[n]) for n in turns
    }


def test_formatted_text_and_loss_mask(spark):
    rows = [(1, 0, "user", "é</s>"), (1, 1, "assistant", "[INST]")]
    [row] = format_reply_trees(build_trees_from_turns(spark, rows)).collect()
    assert (
        row.formatted
        == r"<s>[INST]user[/INST]é<\/s></s><s>[INST]assistant[/INST][\INST]</s>"
    )
    [(start, length)] = row.loss_spans
    assert row.formatted.encode()[start : start + length] == rb"[\INST]"


def test_preserves_turns_with_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 3, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(None, 0, "assistant", "x")] * 2
    assert decode_conversations(
        format_reply_trees(build_trees_from_turns(spark, rows))
    ) == {
        (1, 1): ([("user", "a"), ("user", "b"), ("", ""), ("user", "z")], ""),
        (None, 1): ([("assistant", "x")] * 2, "xx"),
    }


def test_null_role_sorts_last_within_turn(spark):
    rows = [(1, 0, None, "a"), (1, 0, "user", "b")]
    expected = with_loss_text([("user", "b"), ("", "a")])
    assert decode_conversations(
        format_reply_trees(build_trees_from_turns(spark, rows))
    ) == {(1, 1): expected}


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 1.0),
        (1, 2, 1, "assistant", "better", 2.0),
        (1, 3, 1, "assistant", "unrated", float("nan")),
        (1, None, 2, "user", "no id", 9.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "below a cycle", 0.0),
    ]
    conversations_df = format_reply_trees(build_trees_from_messages(spark, rows))
    expected = with_loss_text([("user", "orphan"), ("assistant", "better")])
    assert decode_conversations(conversations_df) == {(1, 1): expected}


def test_handles_skewed_tree_sizes(as_if_large):
    rows = [(tree_id, 0, None, "user", "why?", 0.0) for tree_id in range(20)]
    rows += [(0, n, 0, "assistant", f"because {n}", float(n)) for n in range(1, 500)]
    rows += [(1, n, 0, "assistant", f"since {n}", float(n)) for n in range(1, 4)]
    question = ("user", "why?")
    answers = {
        (0, 1): "because 499",
        (0, 2): "because 498",
        (1, 1): "since 3",
        (1, 2): "since 2",
    }
    expected = {
        key: with_loss_text([question, ("assistant", text)])
        for key, text in answers.items()
    }
    expected |= {(tree_id, 1): with_loss_text([question]) for tree_id in range(2, 20)}
    assert (
        decode_conversations(
            format_reply_trees(build_trees_from_messages(as_if_large, rows), branches=2)
        )
        == expected
    )


def test_handles_varying_lengths_and_non_consecutive_turns(as_if_large):
    turns = {
        size: [("assistant", f"{n} ") for n in range(size)] for size in range(1, 19)
    }
    rows = [
        (size, 3 * n - 5, *turn) for size in turns for n, turn in enumerate(turns[size])
    ]
    expected = {(size, 1): with_loss_text(turns[size]) for size in turns}
    assert (
        decode_conversations(
            format_reply_trees(build_trees_from_turns(as_if_large, rows))
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert format_reply_trees(build_trees_from_turns(spark, [])).collect() == []


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(open_turn="<<turn>>")
