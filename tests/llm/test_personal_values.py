"""Forms of personal values that are easily missed; all values are made up for the test."""

from __future__ import annotations

import pytest

from shoplytics.llm import pseudonyms


@pytest.mark.parametrize(
    ("text", "value", "kind"),
    [
        ("born 03/25/2021.", "03/25/2021", "date"),
        ("at 2021-03-25T10:00:00 sharp", "2021-03-25", "date"),
        ("call 9885552485 now", "9885552485", "phone"),
        ("write to a@mail.example.com", "a@mail.example.com", "email"),
        ("card 4111 1111 1111 1111 123 ok", "4111 1111 1111 1111", "card"),
        ("no 123 456 4111 1111 1111 1111 ok", "4111 1111 1111 1111", "card"),
        ("call +44 20 7946 0958 now", "+44 20 7946 0958", "phone"),
        ("call +33 1 23 45 67 89 now", "+33 1 23 45 67 89", "phone"),
        ("call +44 113 496 0000 now", "+44 113 496 0000", "phone"),
    ],
)
def test_value_is_replaced_and_can_be_restored(text, value, kind):
    for key in (b"%d" % i for i in range(40)):
        new, places = pseudonyms.rewrite_text(text, key)
        assert [(p["kind"], p["start"], p["length"]) for p in places] == [(kind, text.index(value), len(value))]
        assert value not in new and pseudonyms.rewrite_text(new, key, undo=True)[0] == text


def test_equal_dates_stay_linked_however_they_are_written():
    for key in (b"%d" % i for i in range(40)):
        march = [pseudonyms.rewrite_text(t, key)[0] for t in ("2021-03-25", "03/25/2021", "25.03.2021", "25.3.2021")]
        year, month, day = march[0].split("-")
        assert march[1:] == [f"{month}/{day}/{year}", f"{day}.{month}.{year}", f"{day}.{int(month)}.{year}"]
        april = [pseudonyms.rewrite_text(t, key)[0] for t in ("3.4.1985", "03.04.1985", "1985/4/3")]
        day, month, year = april[0].split(".")
        assert april[1:] == [f"0{day}.0{month}.{year}", f"{year}/{month}/{day}"]


def test_no_value_keeps_its_number():
    for size in (2, 26, 50):
        new = [pseudonyms.permute(i, size, b"key", "x") for i in range(size)]
        assert sorted(new) == list(range(size)) and all(i != n for i, n in enumerate(new))
        assert [pseudonyms.permute(n, size, b"key", "x", undo=True) for n in new] == list(range(size))
