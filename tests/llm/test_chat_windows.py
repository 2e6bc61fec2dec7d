"""Windows of formatted conversations against a plain Python version."""

import random

import pytest

from agora.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, tokens long, window string, place long, span int"


def piece(role, text):
    for sign in ("<s>", "<|", "[INST]"):
        text = text.replace(sign, f"{sign[0]}␛1{sign[1:]}")
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def plain_windows(turns, most, history, size):
    """Texts of a conversation's windows, and how many turns each repeats."""
    system = turns[0] if turns[0][0] == "system" else None
    room = max(2, most - (size(system) if system else 0))
    spans, spent, last = [], 0, None
    for turn in turns[1:] if system else turns:
        mark = (spent * 2 // room, size(turn) * 2 > room)
        if last is None or mark[0] != last[0] or mark[1] or last[1]:
            spans.append([])
        spans[-1].append(turn)
        spent, last = spent + size(turn), mark
    windows = []
    for k, span in enumerate(spans or [[]]):
        repeated, left = [], min(history, room - sum(map(size, span)))
        for turn in reversed(spans[k - 1] if k else []):
            left -= size(turn)
            if left < 0:
                break
            repeated.insert(0, turn)
        shown = ([system] if system else []) + repeated + span
        windows.append(("".join(piece(r, t) for r, t, _ in shown), len(repeated) + (k > 0 and system is not None)))
    return windows


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations, some in Japanese, with control strings, empty and very long turns."""
    rng = random.Random(9)
    words = ["so ", "<s>", "これは長い会話です。", "[INST]", "Ünï ", "<|x|> ", "word " * 9, "日本" * 40]
    made = {}
    for conv_id in range(40):
        turns = [("system", "Be brief.", 6)] if conv_id % 3 == 0 else []
        for k in range(rng.randrange(0 if turns else 1, 30)):
            text = "".join(rng.choice(words) for _ in range(rng.randrange(12)))
            turns.append((("user", "assistant")[k % 2], text, rng.randrange(40)))
        made[conv_id] = turns
    made[40] = [("user", "長" * 200_000, 9), ("assistant", "はい", 2)]
    return made


def frame(spark, conversations):
    rows = [(c, k, r, t, n, "w", 7, 8) for c, turns in conversations.items() for k, (r, t, n) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def by_conversation(windows):
    found = {}
    for r in sorted(windows.collect(), key=lambda r: r["window"]):
        found.setdefault(r["conv_id"], []).append((r["text"], r["n_repeated"]))
    return found


@pytest.mark.parametrize("most, history", [(600, 200), (2000, 2000), (100_000, 0)])
def test_windows_match_a_plain_version_and_keep_their_budget(spark, conversations, most, history):
    got = by_conversation(chat_format.format_windows(frame(spark, conversations), max_tokens=most, max_history=history))
    size = lambda turn: len(piece(*turn[:2]).encode())
    assert got == {c: plain_windows(turns, most, history, size) for c, turns in conversations.items()}
    for windows in got.values():
        for text, _ in windows:
            turns = text.count("<|im_start|>") - text.startswith("<|im_start|>system")
            assert turns <= 1 or len(text.encode()) <= most


def test_counted_tokens_are_used(spark, conversations):
    got = by_conversation(chat_format.format_windows(frame(spark, conversations), max_tokens=100, max_history=50, tokens="tokens"))
    assert got == {c: plain_windows(turns, 100, 50, lambda t: t[2]) for c, turns in conversations.items()}


def test_no_turns_give_no_windows(spark):
    assert chat_format.format_windows(frame(spark, {})).count() == 0
    assert chat_format.conversation_digests(frame(spark, {})).count() == 0
