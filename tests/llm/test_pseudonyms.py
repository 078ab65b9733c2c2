"""Personal data among ordinary numbers. All numbers and addresses are made up for the tests."""

import random

import pytest

from reelflow.llm import pseudonyms


@pytest.mark.parametrize("kind", ["mixed", "fours", "years", "timestamps", "long"])
def test_lists_of_numbers_stay_as_they_are(kind):
    dice, wrong = random.Random(2), 0
    for _ in range(1000):
        numbers = {
            "mixed": lambda: [dice.randint(100, 99_999) for _ in range(40)],
            "fours": lambda: [dice.randint(1000, 9999) for _ in range(40)],
            "years": lambda: [dice.randint(1900, 2025) for _ in range(5)],
            "timestamps": lambda: [dice.randint(1_500_000_000_000, 1_900_000_000_000)],
            "long": lambda: [dice.randint(10**9, 10**12) for _ in range(4)],
        }[kind]()
        wrong += bool(pseudonyms.find_personal_data(" ".join(map(str, numbers))))
    assert wrong <= 10


@pytest.mark.parametrize(
    "card", ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "3400 000000 00009", "30000000000004", "6011 0000 0000 0004", "2223 0000 4841 0010", "7536784127813050"]
)
def test_cards_become_cards_of_the_same_issuer(card):
    text = f"pay with {card} 123, or {card} {card}"
    found = pseudonyms.find_personal_data(text)
    assert [text[x.start : x.end] for x in found] == [card] * 3
    other = pseudonyms.pseudonym("card", card, b"key")
    assert other != card and (other[:1] == card[:1] or card[0] == "7")
    assert [x.kind for x in pseudonyms.find_personal_data(other)] == ["card"]
    assert pseudonyms.pseudonym("card", other, b"key", backwards=True) == card


@pytest.mark.parametrize("local", ["josé.luis", "x" * 300, "Иван_7", "a+b", "名前"])
def test_whole_local_parts_are_replaced(local):
    text = f"to {local}@example.com."
    (found,) = pseudonyms.find_personal_data(text)
    assert text[found.start : found.end] == f"{local}@example.com"
    other = pseudonyms.pseudonym("email", f"{local}@example.com", b"key")
    assert other != f"{local}@example.com" and len(other) == len(f"{local}@example.com")
    assert pseudonyms.pseudonym("email", other, b"key", backwards=True) == f"{local}@example.com"
