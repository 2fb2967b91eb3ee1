"""Copies of made-up test items in made-up documents."""

from __future__ import annotations

import random

from civload.llm.decontamination import drop_contaminated, find_test_passages
from texts import as_table


def test_exact_edited_and_clean_documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    text = lambda n: [word() for _ in range(n)]
    item, other = text(40), text(20)
    edited = [w if k % 6 else word() for k, w in enumerate(item)]
    shorter = item[:10] + item[12:25] + text(1) + item[25:]
    say = lambda words: " ".join([*text(100), *words, *text(100)])
    docs = as_table(spark, [say(item), say(edited).upper(), say(shorter), say(item[:6]), say([]), None, "", ", ".join(other)])
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "?!")],
                                  "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in find_test_passages(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 1), (7, 2)}
    assert found[0, 1]["score"] == 1 and (found[0, 1]["first_word"], found[0, 1]["end_word"]) == (100, 140)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_test_passages(docs.limit(0), items).count() == 0


def test_an_item_copied_very_often_is_still_found(spark):
    item = " ".join(f"w{k}" for k in range(20))
    docs = as_table(spark, [f"{k} {item}" for k in range(300)])
    assert find_test_passages(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")).count() == 300


def test_short_passages_and_heavily_edited_copies_are_found(spark):
    long, edited = [f"l{k}" for k in range(200)], [f"e{k}" for k in range(40)]
    changed = [w if k % 4 != 3 else "other" for k, w in enumerate(edited)]
    docs = as_table(spark, [f"{k} start {' '.join(part)} end" for k in range(30)
                            for part in (long[70:115], changed, long[70:85])])
    items = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(edited))], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_test_passages(docs, items).collect()}
    assert found == {(3 * k + i - 1, i): score for k in range(30) for i, score in ((1, 45 / 200), (2, 25.5 / 40))}


def plain_score(item: list[str], words: list[str]) -> float:
    """Best local alignment by the textbook recurrence."""
    row, best = [0.0] * (len(words) + 1), 0.0
    for w in item:
        new = [0.0]
        for k, v in enumerate(words):
            new.append(max(0.0, row[k] + (1 if v == w else -0.5), row[k + 1] - 0.5, new[k] - 0.5))
        row, best = new, max(best, *new)
    return best


def test_equal_to_a_plain_alignment_of_all_pairs(spark):
    """Copies with every second to sixth word changed, parts of items and repeated ones, amid words of the items."""
    rng = random.Random(2)
    vocabulary = [f"v{k}" for k in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(n) for n in (1, 2, 5, 12, 25, 38, 60, 90, 150)]
    texts = []
    for item in items:
        for step in (2, 3, 4, 5, 6, 1000):
            copy = [w if k % step != step - 1 else f"new{rng.randrange(99)}" for k, w in enumerate(item)]
            texts.append(text(rng.randrange(60)) + copy + text(rng.randrange(60)))
        start = rng.randrange(len(item))
        texts.append(text(30) + item[start:start + 30] + text(30))
        texts.append(item * 9)
    wanted = {}
    for d, words in enumerate(texts):
        for i, item in enumerate(items):
            score = plain_score(item, words)
            if score >= min(len(item) / 2, 20):
                wanted[d, i] = score / len(item)
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in find_test_passages(as_table(spark, [" ".join(t) for t in texts]), table).collect()}
    large = {k: v for k, v in wanted.items() if k[1] > 2}  # a pair of words is met by chance
    assert all(got[k] == wanted[k] for k in got) and len(large) > 40
    assert len(large.keys() & got.keys()) >= 0.98 * len(large)
    assert wanted.keys() - got.keys() <= {k for k in wanted if wanted[k] < 0.75}
