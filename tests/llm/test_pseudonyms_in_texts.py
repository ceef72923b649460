"""Personal data within texts; all numbers and dates are invented for these tests."""

from __future__ import annotations

from strata.llm.pseudonyms import pseudonym, pseudonymise

CARD, IBAN = "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32"


def found_values(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"key").collect()
    assert all(r.text != texts[r.doc_id] for r in rows if r.found)
    return [[(f.kind, texts[r.doc_id][f.start : f.end]) for f in r.found] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_numbers_next_to_other_numbers_and_words(spark):
    texts = [f"{CARD} 123", f"123 {CARD}", f"{IBAN} PAID", "DE89 3704 0044 0532 0130 00 EUR", "NO93 8601 1117 947 12", "BE68 5390 0754 7034 THE", "1234 5678 1234 5678"]
    values = [("card", CARD), ("card", CARD), ("iban", IBAN), ("iban", texts[3][:-4]), ("iban", texts[4][:-3]), ("iban", texts[5][:-4])]
    assert found_values(spark, texts) == [*([v] for v in values), []]


def test_telephone_numbers_and_dates_of_many_forms(spark):
    phones = ["+44 20 7946 0958", "+44 (0)20 7946 0958", "+49 30 1234567", "+15551234567", "555 123 4567", "(555) 123-4567", "+1 555.123.4567"]
    dates = ["12/31/1999", "31/12/1999", "31.12.1999", "1.2.2003", "2003/04/05", "1999-12-31"]
    texts = [f"on {value}, or" for value in phones + dates] + ["+44 20 7946 0958 12 people", "31.31.1999 and 12/31-1999"]
    expected = [[("phone", value)] for value in phones] + [[("date", value)] for value in dates] + [[("phone", phones[0])], []]
    assert found_values(spark, texts) == expected


def test_dates_of_one_format_keep_it_and_stay_distinct():
    days = [f"{month}/{day}/{year}" for year in (1999, 2000) for month in range(1, 13) for day in range(1, 29)]
    days += [f"{day}/{month}/{year}" for year in (1999, 2000) for month in range(1, 13) for day in range(13, 29)]
    new = [pseudonym("date", day, b"key") for day in days]
    assert len(set(new)) == len(set(days))
    assert [[len(part) for part in day.split("/")] for day in new] == [[len(part) for part in day.split("/")] for day in days]
