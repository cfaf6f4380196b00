"""Test that small word-rule sets are matched map-side and produce the same tags as the join path."""

from staylens.operators.tagging.rules import RULE_SCHEMA, RuleBook
from staylens.plans import sizing
from tests.support import to_sorted_tuples

PHRASES = [
    ("pool", "pool"),
    ("swim", "Pool"),
    ("spa", "hot tub"),
    ("cafe", "café"),
    ("view", "sea view room"),
]
# Synthetic texts with deliberately unusual characters.
TEXTS = [
    (1, "Hot-tub, POOL and pool", None),
    (2, "very hot", "tub"),
    (3, None, None),
    (3, "", "CAFE"),
    (4, "sea view", "room"),
    (None, "a sea view room", "hot"),
    (5, "!", "sea"),
    (6, "HÔT\xa0\ttub", "po\u200bo\x01l"),
    (7, "ＣＡＦＥ\u0301", "hot\U0001f600tub"),
]
EXPECTED_TAGS = {
    1: ["pool", "spa", "swim"],
    2: [],
    3: ["cafe"],
    4: [],
    None: ["view"],
    5: [],
}
EXPECTED_TAGS |= {6: ["pool", "spa", "swim"], 7: ["cafe"]}


def test_broadcast_rules_avoid_explode_and_match_join_path(table, monkeypatch):
    rule_book = RuleBook.of(
        table(RULE_SCHEMA, [(rule, "words", phrase) for rule, phrase in PHRASES])
    )
    texts = table("id bigint, first string, second string", TEXTS)
    broadcast_tags = rule_book.tags(texts, "id", "first", "second")
    monkeypatch.setitem(sizing.LIMITS, "broadcastBytes", 0)
    assert (
        dict(broadcast_tags.collect())
        == dict(rule_book.tags(texts, "id", "first", "second").collect())
        == EXPECTED_TAGS
    )
    assert (
        "posexplode"
        not in broadcast_tags._jdf.queryExecution().executedPlan().toString()
    )


def test_texts_without_words_get_no_tags(table):
    rule_book = RuleBook.of(table(RULE_SCHEMA, [("spa", "words", "hot tub")]))
    assert to_sorted_tuples(
        rule_book.tags(
            table("id bigint, text string", [(1, None), (2, "?")]), "id", "text"
        )
    ) == [
        (1, []),
        (2, []),
    ]
