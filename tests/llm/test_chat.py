"""Tests for per-speaker chat rendering and loss masks. All conversations are synthetic."""

from random import Random

import pytest

from ratecraft.llm.chat import ChatTemplate, rotate_perspectives
from tests.llm.made_up import (
    to_sorted_tuples,
    has_no_python_udfs,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", ":", "]")


def get_trainable_spans(view):
    return [view.text[start:end] for start, end in view.mask]


def test_each_speaker_becomes_the_assistant(frame):
    turns = [
        (1, 2, "bo b", "Hi \N{SUNRISE}"),
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hello"),
        (1, 4, "ann", "Bye\nnow"),
        (1, 3, "assistant", "Hm"),
    ]
    rotated = rotate_perspectives(with_conflicting_columns(frame(TURNS_SCHEMA, turns)))
    views = {view.speaker: view for view in rotated.collect()}
    assert views["bo b"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi \N{SUNRISE}<|im_end|>\n"
        "<|im_start|>user name=assistant\nHm<|im_end|>\n"
        "<|im_start|>user name=ann\nBye\nnow<|im_end|>\n"
    )
    assert "user name=bo_b\n" in views["ann"].text
    assert {speaker: get_trainable_spans(view) for speaker, view in views.items()} == {
        "ann": ["Hello<|im_end|>", "Bye\nnow<|im_end|>"],
        "bo b": ["Hi \N{SUNRISE}<|im_end|>"],
        "assistant": ["Hm<|im_end|>"],
    }
    for view in views.values():
        assert (view.n_turns, view.n_trained_chars) == (
            5,
            len("".join(get_trainable_spans(view))),
        )
    assert has_no_python_udfs(rotated)


def test_handles_nulls_ties_and_duplicates(frame):
    long_text = "y" * 500_000
    turns = [
        (1, None, "a", "last"),
        (1, 0, "a", None),
        (1, 1, None, "who"),
        (1, 2, "a", "tie 2"),
        (1, 2, "a", "tie 1"),
        (1, 2, "a", "tie 1"),
        (2, 0, "system", "alone"),
        (3, 0, "b", "a ] typed"),
        (None, 0, "c", long_text),
    ]
    views = rotate_perspectives(
        frame(TURNS_SCHEMA, turns), template=SHORT_TEMPLATE
    ).collect()
    assert to_sorted_tuples(
        (v.conv_id, get_trainable_spans(v), v.quotes_markers) for v in views
    ) == [
        (1, ["]", "tie 1]", "tie 2]", "last]"], False),
        (3, ["a ] typed]"], True),
        (None, [f"{long_text}]"], False),
    ]
    assert any("[user:unknown\nwho]" in view.text for view in views)


def test_splits_long_and_unordered_conversations_without_losing_turns(frame):
    turns = [(1, turn, f"p{turn % 3}", f"t{turn}") for turn in range(100)]
    turns += [(2, None, "q", f"u{index}") for index in range(160)]
    views = rotate_perspectives(
        frame(TURNS_SCHEMA, turns), template=SHORT_TEMPLATE, turns_per_part=10
    ).collect()
    assert max(view.n_turns for view in views) <= 25
    spans = [
        (view.speaker, span) for view in views for span in get_trainable_spans(view)
    ]
    assert sorted(spans) == sorted(
        (speaker, f"{text}]") for _, _, speaker, text in turns
    )


@pytest.mark.parametrize("copies", [1, 17, 1000])
def test_deduplicates_repeated_conversations(frame, copies):
    # Synthetic conversation.
    turns = [(1, 0, "system", "S"), (1, 1, "a", "Q"), (1, 2, "b", "A")]
    views = rotate_perspectives(
        frame(TURNS_SCHEMA, turns * copies), template=SHORT_TEMPLATE
    ).collect()
    assert sorted(
        (view.speaker, view.text, get_trainable_spans(view)) for view in views
    ) == [
        ("a", "[system\nS]\n[assistant\nQ]\n[user:b\nA]\n", ["Q]"]),
        ("b", "[system\nS]\n[user:a\nQ]\n[assistant\nA]\n", ["A]"]),
    ]


def test_tied_turns_do_not_split_conversation(frame):
    # Synthetic conversation.
    turns = [
        (1, 0, "system", "S"),
        *((1, 1, "a", f"Q{n}") for n in range(40)),
        (1, 2, "b", "A"),
    ]
    views = rotate_perspectives(frame(TURNS_SCHEMA, turns)).collect()
    assert sorted((view.speaker, view.n_turns) for view in views) == [
        ("a", 42),
        ("b", 42),
    ]


def test_short_conversations_are_not_split_regardless_of_turn_numbers(frame):
    # Synthetic conversations.
    turns = [(1, 1023, "a", "Q"), (1, 1024, "b", "A")]
    turns += [(2, -1, "system", "S"), (2, 5000, "a", "Q"), (2, 2**62, "b", "A")]
    views = rotate_perspectives(frame(TURNS_SCHEMA, turns)).select(
        "conv_id", "part", "n_turns"
    )
    assert sorted(views.collect()) == [(1, 0, 2)] * 2 + [(2, 0, 3)] * 2


def test_parts_include_context_and_reconstruct_conversation(frame):
    # Synthetic conversation in which "c" speaks only once.
    speakers = ["system", "c", *"ab", "system", *"abababab"]
    turns = frame(
        TURNS_SCHEMA, [(None, 7 * n, name, f"é{n}") for n, name in enumerate(speakers)]
    )
    full_views = rotate_perspectives(turns, template=SHORT_TEMPLATE).collect()
    split_views = rotate_perspectives(
        turns, "role", SHORT_TEMPLATE, turns_per_part=3, with_context=True
    ).collect()
    views = {(view.speaker, view.part): view for view in split_views}
    assert (len(full_views), len(split_views)) == (3, 15)
    assert views["b", 4].text == (
        "[system\né0]\n[system\né4]\n[user:a\né9]\n[assistant\né10]\n[user:a\né11]\n"
        "[assistant\né12]\n"
    )
    for full_view in full_views:
        parts = [views[full_view.speaker, part] for part in range(5)]
        assert (
            "".join(part.text[part.n_context_chars :] for part in parts)
            == full_view.text
        )
        assert [
            span for part in parts for span in get_trainable_spans(part)
        ] == get_trainable_spans(full_view)


@pytest.mark.parametrize("with_context", [False, True])
def test_parts_have_bounded_byte_size_and_correct_offsets(frame, with_context):
    # Synthetic conversations: one with many system turns and an oversized turn, and a short one.
    random = Random(2)
    names = ["system", "system", "ann", "bo b", "", None]
    turns = [
        (1, n // 2, random.choice(names), "é" * random.randrange(150))
        for n in range(1500)
    ]
    turns += [(1, 70, "once", "x" * 9000), (2, 0, "ann", "Hi"), *turns[:50]]
    turns = frame(TURNS_SCHEMA, turns)
    limits = {"turns_per_part": 20, "bytes_per_part": 2000}
    full_views = rotate_perspectives(
        turns, "role", SHORT_TEMPLATE, 10_000, 10**7
    ).collect()
    split_df = rotate_perspectives(
        turns, "role", SHORT_TEMPLATE, with_context=with_context, **limits
    )
    views = sorted(split_df.collect(), key=lambda view: view.part)
    assert has_no_python_udfs(split_df) and len(full_views) == 5
    size_factor = 3 if with_context else 1
    assert max(view.n_turns for view in views) <= size_factor * 20
    assert max(2 * view.text.count("é") for view in views) < size_factor * (2000 + 300)
    for full_view in full_views:
        parts = [
            v
            for v in views
            if (v.conv_id, v.speaker) == (full_view.conv_id, full_view.speaker)
        ]
        text, mask = "", []
        for index, part in enumerate(parts):
            assert (part.part, part.offset) == (index, len(text))
            assert bool(part.n_context_chars) == (with_context and index > 0)
            shift = part.offset - part.n_context_chars
            mask += [(start + shift, end + shift) for start, end in part.mask]
            text += part.text[part.n_context_chars :]
        assert (text, mask) == (full_view.text, full_view.mask)


def test_empty_input_returns_no_examples(frame):
    assert rotate_perspectives(frame(TURNS_SCHEMA, [])).count() == 0


def test_random_conversations_match_reference_rendering(frame):
    random = Random(1)
    names = ["system", "ann", "bo b", "cy", None]
    turns = [
        tuple(map(random.choice, (range(20), range(6), names, ["", "é\n\N{SUNRISE}"])))
        for _ in range(200)
    ]

    def render_view(conv_id, assistant):
        text, mask = "", []
        conv_turns = {turn[1:] for turn in turns if turn[0] == conv_id}
        for _, name, message in sorted(
            conv_turns, key=lambda turn: (turn[0], turn[1] or "", turn[2])
        ):
            user = f"user:{(name or 'unknown').replace(' ', '_')}"
            text += (
                "["
                + {assistant: "assistant", "system": "system"}.get(name, user)
                + "\n"
            )
            mask += [(len(text), len(text) + len(message) + 1)] * (name == assistant)
            text += f"{message}]\n"
        return text, mask

    view_keys = {
        (turn[0], turn[2]) for turn in turns if turn[2] not in ("system", None)
    }
    views = rotate_perspectives(
        frame(TURNS_SCHEMA, turns), template=SHORT_TEMPLATE
    ).collect()
    assert {(v.conv_id, v.speaker): (v.text, v.mask) for v in views} == {
        key: render_view(*key) for key in view_keys
    }
