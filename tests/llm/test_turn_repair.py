"""Repairs are the cheapest there are, by trying all of them on short conversations."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from rentlens.llm import turn_repair
from rentlens.llm.turn_repair import Grammar, learn_rules, plan_repairs, repaired_digests, repaired_turns

PATTERN = re.compile(r"(s?(ua)+)?")


def all_repairs(symbols):
    """Every way to edit a conversation, with at most two turns inserted in one place."""
    def inserted(done):
        for roles in ("", "u", "a", "uu", "ua", "au", "aa"):
            yield from ((cost + 3 * len(roles), edits + "I" * len(roles), out + roles) for cost, edits, out in done)

    done = [(0, "", "")]
    for symbol in symbols:
        role, extra = symbol.lower(), 3 * symbol.isupper()
        before, done = list(inserted(done)), []
        for cost, edits, out in before:
            done.append((cost + 4, edits + "D", out))
            if role != "x":
                done += [(cost + extra, edits + "K", out + role)] + [(cost + 3 + extra, edits + "R", out + r) for r in "ua"]
        done = [option for option in done if re.fullmatch("s?(ua)*u?", option[2])]
    return [option for option in inserted(done) if PATTERN.fullmatch(option[2])]


def test_edits_are_the_cheapest_and_first(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("suaoxSUA") for _ in range(rng.randint(1, 4))) for _ in range(150)]
    rules = learn_rules(spark.createDataFrame([(t,) for t in texts * 3], "symbols string"))
    assert rules
    for grammar in (Grammar(rules), Grammar([])):
        for text in texts:
            assert grammar.repair([text]) == min(all_repairs(text))[:2], text
    long = "".join(rng.choice("uauauasx") for _ in range(5000))
    assert Grammar(rules).repair([long]) == Grammar([]).repair([long[:1024], long[1024:]])


# Made-up turns.
TURNS = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 4, "user", "An unfinished"),
         (2, 0, "assistant", "\n "), (3, None, "system", "Be kind."), (3, 2, None, "Who speaks?"), (3, 3, "assistant", None),
         (None, 0, "user", "Lost."), (None, 1, "assistant", "Found.")]


def conversations(spark, rows=TURNS):
    return spark.createDataFrame([(*row, "own") for row in rows],
                                 "conv_id long, turn long, role string, text string, audit string")


def test_faults_edits_and_texts(spark):
    turns = conversations(spark)
    plans = plan_repairs(turns)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"),
                     3: (0, 1, 0, 0, 2, 10, "KIRD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = sorted((r.conv_id or 0, r.turn, r.role, r.text, r.edit) for r in repaired_turns(turns, plans).collect())
    assert repaired == [
        (0, 0, "user", "Lost.", "K"), (0, 1, "assistant", "Found.", "K"), (1, 0, "user", "Hi.", "K"),
        (1, 1, "assistant", "Yes?", "K"), (3, 0, "system", "Be kind.", "K"), (3, 1, "user", "", "I"),
        (3, 2, "assistant", "Who speaks?", "R")]
    digests = {row.conv_id: row.repaired_sha256 for row in repaired_digests(turns, plans).collect()}
    assert digests[1] == sha256(b"user:Hi.\nassistant:Yes?").hexdigest() and digests[2] == sha256(b"").hexdigest()


def test_long_conversations_in_several_strings(spark, monkeypatch):
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(50) if turn % 7]
    whole = plan_repairs(conversations(spark, rows)).collect()
    monkeypatch.setattr(turn_repair, "TURNS_AT_ONCE", 4)
    assert plan_repairs(conversations(spark, rows)).collect() == whole
    assert whole[0].gaps == 6 and whole[0].cost > 0


def test_empty_table(spark):
    none = conversations(spark).where(F.lit(False))
    assert plan_repairs(none).count() == 0 and repaired_turns(none, plan_repairs(none)).count() == 0
