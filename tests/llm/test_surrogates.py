import re

import pytest

from quantlake.llm import surrogates
from tests.llm.rows import ODD_TEXTS, documents

# All personal data below are made up for these tests.
KEY = b"test key"
ONE_OF_EACH = {
    "email": "Jane.Roe42@mail7.example.com", "ip": "203.0.113.77", "card": "4539 1488 0343 6467", "identity": "078-05-1120",
    "phone": "+1 (741) 555-3069", "iban": "DE89 3704 0044 0532 0130 00", "male": "Carl Quixley", "female": "Мария Зотова",
}
TITLE = {"male": "Mr. ", "female": "Госпожа "}


def shape(text):
    return re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", text))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_moves_everything(size):
    moved = [surrogates.permute(i, size, KEY, "x") for i in range(size)]
    assert sorted(moved) == list(range(size)) and (size == 1 or all(i != m for i, m in enumerate(moved)))


@pytest.mark.parametrize("kind", ONE_OF_EACH)
def test_surrogates_keep_kind_and_form(kind):
    text = ONE_OF_EACH[kind]
    whole = f"é {TITLE.get(kind, '')}{text}, and."
    (found,) = surrogates.find_entities(whole, KEY)
    assert (found.kind, whole[found.start:found.end]) == (kind, text)
    assert found.surrogate != text
    again = surrogates.find_entities(surrogates.replace_entities(whole, [found]), KEY)
    assert [e.kind for e in again] == [kind]
    if kind not in ("ip", "male", "female"):
        assert shape(found.surrogate) == shape(text)
    if kind == "card":
        digits = found.surrogate.replace(" ", "")
        assert surrogates._check_digit(digits[:-1]) == int(digits[-1])
    if kind == "female":
        assert found.surrogate.split()[0] in surrogates.GIVEN["cyrillic", "female"]
    assert surrogates.find_entities(whole, b"other")[0].surrogate != found.surrogate


def test_distinct_stay_distinct_and_equal_stay_equal():
    names = [*surrogates.GIVEN["latin", "male"], *[a + b + c for a in "BCDF" for b in "aeiou" for c in ("rl", "ul", "lix")]]
    names += [*surrogates.GIVEN["latin", "female"], *[a + b + c + d for a in "BCDFGKLMNPRST" for b in "aeiou" for c in ("mm", "r", "tt") for d in "aeo"]]
    assert len({surrogates._name(n, KEY) for n in set(names)}) == len(set(names))
    text = "+1 741-555-3069 or +1 (741) 555-3069, A@b.com, a@b.com"
    phone1, phone2, mail1, mail2 = surrogates.find_entities(text, KEY)
    assert re.sub(r"\D", "", phone1.surrogate) == re.sub(r"\D", "", phone2.surrogate)
    assert mail1.surrogate.lower() == mail2.surrogate


def test_documents_without_personal_data_do_not_change(spark):
    texts = [*ODD_TEXTS, "in 1999-2004 12 345 3.14159 v1.2.3.4.5", f"call {ONE_OF_EACH['phone']} now"]
    docs = documents(spark, texts).selectExpr("*", "1 as entities")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "secret").collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].text == t and not rows[i].entities for i, t in enumerate(texts[:-1]))
    assert "3069" not in rows[len(texts) - 1].text


def test_whole_names_and_their_other_mentions():
    text = ("Smith came. Mr John Paul Smith met Mrs J. R. O'Neill-Quick and Herr van der Zorn. SMITH said that Paul, J. Smith "
            "and O'Neill saw Zorns Haus, Smith's smith and smith@mail.example.")
    found = surrogates.find_entities(text, KEY)
    assert [text[e.start:e.end] for e in found] == [
        "Smith", "John Paul Smith", "J. R. O'Neill-Quick", "van der Zorn", "SMITH", "Paul", "J. Smith", "Neill", "Zorn", "Smith",
        "smith@mail.example"]
    new = [e.surrogate for e in found]
    john, paul, smith = new[1].split()
    assert {john, paul, smith}.isdisjoint({"John", "Paul", "Smith"})
    assert (new[0], new[4], new[5], new[9]) == (smith, smith.upper(), paul, smith)
    assert new[6] == f"{new[2][0]}. {smith}" and new[2][0] != "J"
    assert new[2][6:8] == "O'" and new[2][8:13] == new[7] and new[3] == f"van der {new[8]}"
    after = surrogates.replace_entities(text, found)
    assert not re.search("Smith|SMITH|Paul|John|Neill|Quick|Zorn", after) and "'s smith and" in after


def test_names_end_where_the_sentence_goes_on():
    for text, name in {"Mr. K. left": "K", "Ask Mr Zorn. The end": "Zorn", "Why Mr Zorn Was The Best": "Zorn",
                       "Mr J.F. Zorn I am": "J.F. Zorn", "Monsieur Jean-Luc Zorn’s": "Jean-Luc Zorn"}.items():
        assert [text[e.start:e.end] for e in surrogates.find_entities(text, KEY)] == [name]


def test_numbers_that_only_look_like_personal_data_stay():
    for text in ("at 1700000000000 ms", "at 1700000000003 ms", "order 4539 1488 0343 6468", "no 9807915762804490", "version 1.2.3.4 is out"):
        assert surrogates.find_entities(text, KEY) == []
    assert [e.kind for e in surrogates.find_entities("4539148803436467 from 1.2.3.4", KEY)] == ["card", "ip"]
