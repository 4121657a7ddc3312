"""Personal data replaced by surrogates of the same kind and form.

Found are e-mail addresses, IPv4 addresses, payment card numbers with a valid
check digit, telephone numbers, national identity numbers in 3-2-4 form, IBANs, and names after a title:
all their words and initials there, and each of the words wherever else the same
text has it with a capital.  Names that a text never gives a title are not found.
Every one is replaced by another value of its kind: same length and punctuation,
same case, a valid check digit for cards and IBANs, and for names the same
gender and script.

A surrogate comes from a keyed permutation of all values of that form which
leaves none in place.  So one person's data get one surrogate in every document,
two persons' data never get the same one, and no table of replacements has to be
kept or shared; without the secret key it can't be undone.  Where two ways of
replacing could collide, as for listed and other names, results that fall into the
other's range are permuted again until they leave it.

NULL text stays NULL; repeated rows get equal replacements.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quantlake.llm.words import pieces

ROUNDS = 8
# Given names by script and gender.
GIVEN = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Henry Ivan James Karl Louis Marco Noah Oscar Paul Robert Simon "
                       "Thomas Victor".split(),
    ("latin", "female"): "Alice Bella Clara Diana Emma Flora Greta Helen Irene Julia Karen Laura Maria Nora Olivia Paula Rosa "
                         "Sofia Teresa Vera".split(),
    ("cyrillic", "male"): "Алексей Борис Виктор Григорий Дмитрий Егор Иван Максим Николай Олег Павел Сергей".split(),
    ("cyrillic", "female"): "Анна Вера Галина Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
}
TITLES = {
    "male": "Mr Herr Monsieur Señor Sr Sir Господин".split(),
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Lady Госпожа".split(),
}
# Small words inside names, which stay, and words that end a name in a headline.
PARTICLES = "van von der den de del della di da dos du la le bin ibn zu ter ten".split()
NO_NAMES = "The And Or But Of In On At To For By With From Is Was Are Has Had Says Said Who When Where Why How".split()
_SMALL = "".join(c for c in map(chr, range(0x530)) if c.islower())
_CAPITAL = rf"[^\W\d_{_SMALL}]"
_WORD = rf"(?!(?:{'|'.join(NO_NAMES)})(?!\w))(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
_BEFORE = rf"(?:{_CAPITAL}(?:\.[\x20-]?|\x20)|(?:{'|'.join(PARTICLES)})\x20)*"
_NAME = rf"{_BEFORE}{_WORD}(?:\x20{_BEFORE}{_WORD})*|{_CAPITAL}(?!\w)"
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
PATTERNS = (
    ("email", r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    ("ip", r"(?<![\w.])(?<![Vv]ersion\x20)(?<![Rr]elease\x20)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)"),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    ("card", r"(?<![\w.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"),
    ("identity", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    ("phone", r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,4}){1,4}"
              r"|\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\w-])"),
    ("name", rf"(?<!\w)(?:{_TITLE})\.?\x20(?P<name>{_NAME})"),
)
FOUND = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS))
# A word, with the initials before it; German and English forms in -s count as the name.
MENTION = re.compile(rf"(?<!\w)(?P<initials>(?:{_CAPITAL}\.[\x20-]?)*)(?P<word>{_CAPITAL}[^\W\d_]+)(?!\w)")
LETTERS = re.compile(r"[^\W\d_]+")
# Every text with a match also matches this one.
LIKELY = rf"@|[0-9][0-9 ().-]{{5}}|[A-Z]{{2}}[0-9]{{2}}|(?:{_TITLE})\.? "


class Entity(NamedTuple):
    kind: str
    start: int
    end: int
    surrogate: str


def permute(value: int, size: int, key: bytes, form: str) -> int:
    """A keyed permutation of 0..size-1 without a fixed point, if ``size`` is over 1:
    one step forward in an order that only the key tells."""
    if size < 2:
        return value
    return _shuffle((_shuffle(value, size, key, form, 1) + 1) % size, size, key, form, -1)


def _shuffle(value: int, size: int, key: bytes, form: str, way: int) -> int:
    """Feistel rounds over two digits of about sqrt(size), forward or back,
    repeated until the result is below ``size``."""
    left = math.isqrt(size - 1) + 1
    right = -(-size // left)
    while True:
        a, b = divmod(value, right)
        for turn in range(ROUNDS)[::way]:
            if turn % 2:
                b = (b + way * _noise(key, form, turn, a)) % right
            else:
                a = (a + way * _noise(key, form, turn, b)) % left
        value = a * right + b
        if value < size:
            return value


def _noise(key: bytes, form: str, turn: int, value: int) -> int:
    return int.from_bytes(hashlib.blake2b(f"{form}:{turn}:{value}".encode(), key=key, digest_size=24).digest(), "big")


def _permute_chars(text: str, key: bytes, form: str) -> str:
    """Digits become digits and letters letters of the same case; others stay.
    Spellings that differ only in case stay so."""
    sizes = [10 if c.isdecimal() else 26 if c.isascii() and c.isalpha() else 1 for c in text]
    value = 0
    for c, size in zip(text.lower(), sizes, strict=True):
        value = value * size + (int(c) if size == 10 else ord(c) - 97 if size == 26 else 0)
    shape = "".join("9" if s == 10 else "a" if s == 26 else c for c, s in zip(text, sizes, strict=True))
    value, out = permute(value, math.prod(sizes), key, f"{form}:{shape}"), []
    for c, size in zip(reversed(text), reversed(sizes), strict=True):
        value, digit = divmod(value, size)
        new = str(digit) if size == 10 else chr(97 + digit) if size == 26 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out))


def _email(text: str, key: bytes) -> str:
    body, end = text.rsplit(".", 1)
    return f"{_permute_chars(body, key, 'email.' + end.lower())}.{end}"


def _ip(text: str, key: bytes) -> str:
    value = permute(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _check_digit(body: str) -> int:
    doubled = [int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(body))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def is_card(text: str) -> bool:
    """Whether the last digit is the check digit of the others.  Of numbers with 13
    digits, which times in milliseconds have too, only those from 4 on are cards."""
    digits = "".join(c for c in text if c.isdecimal())
    return _check_digit(digits[:-1]) == int(digits[-1]) and (len(digits) > 13 or digits[0] == "4")


def _card(text: str, key: bytes) -> str:
    """Keeps the first digit and makes the last one the check digit."""
    digits = "".join(c for c in text if c.isdecimal())
    body = digits[0] + _permute_chars(digits[1:-1], key, f"card{digits[0]}")
    new = iter(f"{body}{_check_digit(body)}")
    return "".join(next(new) if c.isdecimal() else c for c in text)


def _phone(text: str, key: bytes) -> str:
    """Keeps the country code.  Punctuation does not change the number."""
    prefix = re.match(r"\+\d{1,3}(?=[ .(-])|", text)[0]
    digits = "".join(c for c in text[len(prefix):] if c.isdecimal())
    new = iter(_permute_chars(digits, key, f"phone{prefix}"))
    return prefix + "".join(next(new) if c.isdecimal() else c for c in text[len(prefix):])


def _iban(text: str, key: bytes) -> str:
    """Keeps the country and makes the check digits right."""
    plain = text.replace(" ", "")
    rest = _permute_chars(plain[4:], key, f"iban{plain[:2]}")
    number = int("".join(str(int(c, 36)) for c in rest + plain[:2] + "00"))
    new = iter(f"{plain[:2]}{98 - number % 97:02d}{rest}")
    return "".join(c if c == " " else next(new) for c in text)


@lru_cache(maxsize=256)
def _cycle(names: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each name's successor in a keyed order."""
    order = sorted(names, key=lambda n: _noise(key, "name", 0, sum(ord(c) << 21 * i for i, c in enumerate(n))))
    return dict(zip(order, order[1:] + order[:1], strict=True))


def _name(text: str, key: bytes) -> str:
    """A listed given name becomes another of its gender; other names and initials
    keep their length and get other letters of their script, but don't become
    listed ones of either gender.  The title plays no part, so a name has one
    surrogate and shares it with no other.  Particles and the O in O'Neill stay."""
    script = "cyrillic" if re.search("[а-яА-Я]", text) else "latin"
    given = _cycle(tuple(GIVEN[script, "male"]), key) | _cycle(tuple(GIVEN[script, "female"]), key)

    def replace(m: re.Match) -> str:
        word = m[0]
        if word[0].islower() or len(word) == 1 and text[m.end():m.end() + 1] in ("'", "’"):
            return word
        if new := given.get(word.capitalize()):
            return new.upper() if word.isupper() else new
        new = _letters(word, script, key)
        while new.capitalize() in given:
            new = _letters(new, script, key)
        return new

    return LETTERS.sub(replace, text)


def _letters(word: str, script: str, key: bytes) -> str:
    """Vowels become vowels and consonants consonants, so that names stay names."""
    sets = (("aeiou", "bcdfghjklmnpqrstvwxyz") if script == "latin" else ("аеиоуэюя", "бвгджзйклмнпрстфхцчшщ"))
    kinds = [next((s for s in sets if c in s), None) for c in word.lower()]
    value, shape = 0, "".join(c if s is None else str(sets.index(s)) for c, s in zip(word.lower(), kinds, strict=True))
    for c, s in zip(word.lower(), kinds, strict=True):
        value = value * len(s) + s.index(c) if s else value
    value, out = permute(value, math.prod(len(s) for s in kinds if s), key, f"letters:{shape}"), []
    for c, s in zip(reversed(word), reversed(kinds), strict=True):
        new = c
        if s:
            value, at = divmod(value, len(s))
            new = s[at].upper() if c.isupper() else s[at]
        out.append(new)
    return "".join(reversed(out))


REPLACE: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "iban": _iban,
    "identity": lambda text, key: _permute_chars(text, key, "identity"),
    "male": _name, "female": _name,
}


def find_entities(text: str, key: bytes) -> list[Entity]:
    """All personal data of a text, in order, with surrogates."""
    found = []
    for m in FOUND.finditer(text):
        kind = m.lastgroup.rstrip("_")
        if kind == "card" and not is_card(m[0]):
            continue
        if kind == "name":
            title = re.match(r"\w+", m[0])[0]
            kind = "male" if title in TITLES["male"] else "female"
        a, b = m.span("name") if m["name"] else m.span()
        found.append((kind, a, b))
    found += _mentions(text, found)
    return [Entity(kind, a, b, REPLACE[kind](text[a:b], key)) for kind, a, b in sorted(found, key=lambda x: x[1])]


def _mentions(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Where else the text has words of the names found in it.  A word counts for
    the gender that it was first found with."""
    names: dict[str, str] = {}
    for kind, a, b in found:
        if kind in TITLES:
            for word in LETTERS.findall(text[a:b]):
                if len(word) > 1 and not word[0].islower():
                    names.setdefault(word.lower(), kind)
    if not names:
        return
    taken = iter([*found, ("", len(text), len(text))])
    _, start, end = next(taken)
    for m in MENTION.finditer(text):
        word = m["word"].lower()
        stem = word if word in names else word.removesuffix("s")
        if stem not in names:
            continue
        a, b = m.start(), m.start("word") + len(stem)
        while end <= a and end < len(text):
            _, start, end = next(taken)
        if b <= start or a >= end:
            yield names[stem], a, b


def replace_entities(text: str, entities: list[Entity]) -> str:
    out, at = [], 0
    for e in entities:
        out += [text[at:e.start], e.surrogate]
        at = e.end
    return "".join([*out, text[at:]])


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and ``entities``: kind, start and end
    in the original text, and surrogate.  Other columns are not used."""
    source = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    own_key = hashlib.blake2b(secret.encode(), digest_size=32).digest()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("surrogate", pa.string())]))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            column, found, changed = batch.column("text"), [[]] * batch.num_rows, {}
            for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(column, LIKELY), False)).to_pylist():
                body = column[i].as_py()
                if entities := find_entities(body, own_key):
                    found[i] = [e._asdict() for e in entities]
                    changed[i] = replace_entities(body, entities)
            if changed:
                mask = pa.array([i in changed for i in range(batch.num_rows)])
                column = pc.replace_with_mask(column, mask, pa.array(list(changed.values()), column.type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(found, kind)],
                                             ["doc_id", "text", "entities"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, text string, "
                                  "entities array<struct<kind:string,start:bigint,end:bigint,surrogate:string>>")


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data.  The key comes from
    the setting ``spark.quantlake.surrogateKey``; without it, a fixed one is used
    and the replacements are not secret."""
    secret = spark.conf.get("spark.quantlake.surrogateKey", "not secret")
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), secret)
