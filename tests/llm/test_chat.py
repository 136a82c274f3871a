import random
from hashlib import sha256

from innsight.llm import chat

# All chat turns here are made up for these tests.
TEXTS = ["", "hi", "</s>[INST] ok [/INST]", "<|end|><|turn assistant|>me", "back\\slash\\", "a | b", "line\nbreak", "é🙂", "w " * 90]


def conversation(rng, n):
    roles = ["system"] * rng.randint(0, 2)
    roles += [rng.choice(["user", "assistant"]) for _ in range(n)]
    return [(r, rng.choice(TEXTS)) for r in roles]


def test_windows_hold_every_turn_once_within_the_budget():
    rng = random.Random(11)
    for _ in range(400):
        turns = conversation(rng, rng.randint(0, 40))
        budget = rng.choice([20, 120, 500])
        made = list(chat.windows((chat.Turn(r, t, chat.count_tokens(t)) for r, t in turns), budget, budget // 4))
        assert [x for text, _, repeated in made for x in chat.read_window(text, repeated)] == turns
        learned = [chat.unescape(text[a:b]) for text, loss, _ in made for a, b in loss]
        assert learned == [t for r, t in turns if r == "assistant"]
        for text, _, repeated in made:
            shown = chat.read_window(text, 0)
            fresh = chat.read_window(text, repeated)
            assert sum(chat.count_tokens(t) for _, t in shown) <= budget or len(fresh) == 1


def test_repeated_turns_never_outgrow_the_new_ones():
    short = [chat.Turn("user", "so it is then", 4)] * 800
    for system in ([chat.Turn("system", "rule " * 1100, 1100)], [chat.Turn("system", "rule " * 5, 5)] * 800):
        made = list(chat.windows(iter(system + short)))
        given = sum(len(t.text) + len("<|turn system|><|end|>") for t in system + short)
        assert sum(len(text) for text, _, _ in made) <= 2.5 * given
        assert sum(len(chat.read_window(text, repeated)) for text, _, repeated in made) == len(system + short)
    # Many short turns share a window as long as its budget lasts.
    assert len(list(chat.windows(iter([chat.Turn("user", "", 0)] * 1000)))) == 1


def test_read_back_from_windows(spark):
    rng = random.Random(12)
    rows, want = [], {}
    for conv_id in [*range(40), None, -7]:
        turns = conversation(rng, 1500 if conv_id == 3 else rng.randint(1, 12))
        rows += [(conv_id, i, r, t, "x") for i, (r, t) in enumerate(turns)]
        answers = "".join(t for r, t in turns if r == "assistant")
        want[conv_id] = (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         len(answers), sha256(answers.encode()).hexdigest())
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window string")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert got == want
    odd = spark.createDataFrame([(1, None, None, None), (1, 0, "user", None), (1, 0, "user", None)],
                                "conv_id long, turn int, role string, text string")
    assert chat.read_back(chat.format_conversations(odd)).first().n_turns == 3
    assert chat.read_back(chat.format_conversations(odd.limit(0))).count() == 0
