"""Pseudonyms keep format and validity, link equal values and touch nothing else. All values are made up."""

from __future__ import annotations

import re
from datetime import date

from civload.llm.pseudonyms import pseudonymise


def replaced(spark, texts, key="k"):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sorted(pseudonymise(table, key, count_col="n").collect())
    return [r["text"] for r in rows], [r["n"] for r in rows]


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format(spark):
    texts = ["4111 1111 1111 1111", "x 4111111111111111.", "12.34.56.78", "078-05-1120", "1987-03-09", "9.3.1987",
             "GB82 WEST 1234 5698 7654 32", "anna.b+7@mail.example.com", "+1 (212) 555-0142", "password=0123456789abcdef01"]
    new, counts = replaced(spark, texts)
    assert counts == [1] * len(texts)
    assert all(a != b for a, b in zip(texts, new, strict=True))
    assert luhn(new[0].replace(" ", "")) and new[1] == f"x {new[0].replace(' ', '')}."
    assert all(int(x) < 256 for x in new[2].split("."))
    assert re.fullmatch(r"\d{3}-\d{2}-\d{4}", new[3])
    day = date.fromisoformat(new[4])
    assert day.year // 100 == 19 and new[5] == f"{day.day}.{day.month}.{day.year}"
    account = new[6].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert re.fullmatch(r"[a-z]{4}\.[a-z]\+\d@mail\.example\.com", new[7])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[8])
    assert re.fullmatch(r"password=\d{10}[a-f]{6}\d{2}", new[9])


def test_invalid_values_and_plain_text_stay(spark):
    texts = [None, "", "no values, 12 at 3.50", "4111111111111112", "1.2.3.400", "000-12-3456", "1990-02-31", "@", "a@b",
             "x" * 200_000 + "1"]
    assert replaced(spark, texts) == (texts, [0] * len(texts))


def test_dates_are_permuted_one_to_one(spark):
    days = [date.fromordinal(date(1999, 1, 1).toordinal() + k).isoformat() for k in range(730)]
    new, _ = replaced(spark, days)
    assert len(set(new)) == len(days)
    assert replaced(spark, days[:5], "other key")[0] != new[:5]


def test_neighbouring_values_are_replaced_as_if_alone(spark):
    first = ["+1 (826) 555-4081", "+18265554081", "+33 1 23 45 67 89", "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"]
    second = ["190.137.223.204", "2020-01-02", "12/31/2020", "078-05-1120", "212-555-0142", "4111 1111 1111 1111", "12@example.com"]
    alone = dict(zip(first + second, replaced(spark, first + second)[0], strict=True))
    pairs = [(a, b) for a in first for b in second if not a[0] == b[0] == "4"]
    new, counts = replaced(spark, [f"{a} {b}" for a, b in pairs])
    assert new == [f"{alone[a]} {alone[b]}" for a, b in pairs] and set(counts) == {2}
    # Numbers that end in a short extension stay whole.
    assert not replaced(spark, ["+1 212 555 0142-5"])[0][0].endswith("0142-5")


def test_secrets_in_capitals(spark):
    small, large = 'token = "9233a8ec01b2c3d4"', 'TOKEN = "9233A8EC01B2C3D4"'
    account = "DE89370400440532013000"
    new, counts = replaced(spark, [small, large, "KEY=AB12CDEF01234567 NEXT", "AB12CDEF01234567", account, f'"{account}"'])
    assert counts == [1, 1, 1, 0, 1, 1]
    assert new[1] == new[0].upper() and re.fullmatch(r"KEY=[A-F]{2}\d\d[A-F]{4}\d{8} NEXT", new[2])
    assert new[4].startswith("DE") and new[5] == f'"{new[4]}"'


def test_phone_numbers_stay_linked_in_every_spelling(spark):
    """The numbers are made up; their country codes have one to three digits."""
    spaced = ["+33 1 23 45 67 89", "+44 20 7946 0958", "+1 (212) 555-0142", "+971-50-123-4567", "+7 495 123-45-67", "+358 40 1234567"]
    compact = ["+" + re.sub(r"\D", "", number) for number in spaced]
    new, counts = replaced(spark, spaced + compact)
    assert set(counts) == {1}
    for old, a, b in zip(spaced, new, new[len(spaced):]):
        assert re.sub(r"\D", "", a) == b[1:] and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", old)
        assert re.match(r"\+\d+", a)[0] == re.match(r"\+\d+", old)[0]
