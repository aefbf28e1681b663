"""Replace personal data and secrets in texts by keyed surrogates of the same kind and format.

The surrogate of an entity depends only on a secret key and the entity's plain form, so it is the
same wherever and however the entity is written.  Digits become digits, letters become letters of the
same case and script, card numbers keep their check digit, and given names keep their gender.  Where two
entities would get the same surrogate, or a surrogate is itself an entity of the corpus, the later
one draws again; only those exceptions travel as a table.  Tables written on the way hold entities and surrogates
sealed with the key, never in clear.

Persons are known by a title before their name, and then wherever a word of the name recurs in the text.
Each word of a name has its own surrogate, so full names, surnames and given names of a person agree.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from string import ascii_uppercase

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.tables import free_name, stored

# Given names by gender; the names of a list change places.
GIVEN_NAMES = {
    "female": "Anna Clara Elena Emma Julia Laura Lucia Maria Marie Nina Paula Sara Sofia".split(),
    "male": "Anton David Felix Hugo Jan Jonas Leon Louis Lucas Mario Martin Paul Peter".split(),
}
_LISTS = [*GIVEN_NAMES.values(), list(ascii_uppercase)]  # initials change places too
_LISTED = {name.lower() for names in _LISTS for name in names}
_TITLE = "Mr|Mrs|Ms|Miss|Dr|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?"
_CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
_NAME = rf"(?!(?:{_TITLE})\b){_CAPITAL}[^\W\d_]*(?:['’]{_CAPITAL}[^\W\d_]+)*"
_PARTICLE = "van|von|vom|zu|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|y"
_FURTHER_NAME = rf"(?:(?:[ -]|(?<=\.))(?:(?:{_PARTICLE}) )*(?:{_CAPITAL}\.|(?!{_CAPITAL}(?![\w'’])){_NAME}))"

_SECRET = "password|passwd|token|secret|api[_-]?key"
_ALONE = r"(?<!\w)(?<!\d[.,/-])"
_PHONES = (
    r"(?<!\w)(?:\+\d{1,3}[ .-]?|00[1-9]\d{0,2}[ .-])(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}",
    r"\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}",
    _ALONE + r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    _ALONE + r"(?:\(0[1-9]\d{0,3}\)[ ./-]{0,3}|0[1-9]\d{0,3}[ ./-]{1,3})(?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d\d(?:[ .-]\d\d){2,3})",
    _ALONE + r"0[1-9]\d{8,9}",
)

_EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
_IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)"
_ACCESS_KEY = r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
_OWN_FORM = f"{_EMAIL}|{_IP}|{_ACCESS_KEY}"  # known by their form, also where they are called a secret

PATTERNS = {
    "email": _EMAIL,
    "ip": _IP,
    "access_key": _ACCESS_KEY,
    "secret": rf"(?i:{_SECRET})(?:[_-](?:access[_-])?key)?\\?[\"']?\s*[=:]\s*\\?[\"']?(?!{_OWN_FORM})"
              r"(?P<value>(?<=\")[^\"\n]{6,200}(?=\")|(?<=')[^'\n]{6,200}(?=')|[^\s\"']{6,})",
    "card": r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)",
    "phone": rf"(?:{'|'.join(_PHONES)})(?!\w)",
    "person": rf"\b(?:(?:{_TITLE})\.? )+(?P<name>(?:(?:{_PARTICLE}) )*(?:{_CAPITAL}\.(?=[ -]?{_CAPITAL})|{_NAME}){_FURTHER_NAME}{{0,4}})",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_NAME_WORD = re.compile(rf"(?<![^\W_]){_NAME}")
_MAY_HOLD = rf"[0-9@]|AKIA|ASIA|(?i:{_SECRET})|\b({_TITLE})\b"
_A_VALUE = re.compile(r"(?![A-Za-z_][\w.]*\().*[^\W_]", re.S)  # not a masked value such as ***, nor a function call
_VOWELS, _CONSONANTS = "aeiou", "bcdfghjklmnpqrstvwxyz"


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order; every word of a name is one.

    A title before a name and what a secret is called are not part of it.
    """
    found, names = [], set()
    for match in _ENTITY.finditer(text):
        kind = match.lastgroup
        if kind == "secret" and not _A_VALUE.match(match["value"]):
            continue
        if kind == "person":
            words = list(_NAME_WORD.finditer(text, *match.span("name")))
            names.update(word[0].lower() for word in words if len(word[0]) > 1)
            found += [(*word.span(), kind) for word in words]
        else:
            found.append((*match.span("value" if kind == "secret" else 0), kind))
    if names:
        edges = [0, *(edge for start, end, _ in found for edge in (start, end)), len(text)]
        found += [(*word.span(), "person") for start, end in zip(edges[::2], edges[1::2])
                  for word in _NAME_WORD.finditer(text, start, end) if word[0].lower() in names]
        found.sort()
    return found


def plain(kind: str, value: str) -> str:
    """The form that all spellings of an entity share."""
    if kind in ("card", "phone"):
        return re.sub(r"\D", "", value)
    return value.lower() if kind in ("email", "person") else value


def _luhn(digits: str) -> int:
    """Remainder of the checksum; valid card numbers have 0."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


class _Draws:
    """An endless keyed stream of small numbers for one entity and attempt."""

    def __init__(self, key: bytes, *parts: object) -> None:
        self.key, self.seed, self.turn, self.left = key, "\x1f".join(map(str, parts)).encode(), 0, b""

    def below(self, limit: int) -> int:
        if len(self.left) < 4:
            self.left = hmac.new(self.key, self.seed + self.turn.to_bytes(8, "big"), hashlib.sha256).digest()
            self.turn += 1
        number, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return number % limit


def _other_letter(letter: str, draws: _Draws) -> str:
    """A letter of the same case and script."""
    small = letter.lower()
    if small.isascii():
        pool = _VOWELS if small in _VOWELS else _CONSONANTS
        drawn = pool[draws.below(len(pool))]
    else:
        near = [c for c in map(chr, range(ord(small) & ~31, (ord(small) & ~31) + 32)) if c.isalpha() and c.islower() == small.islower()]
        drawn = near[draws.below(len(near))] if near else small
    return drawn.upper() if letter.isupper() and len(drawn.upper()) == 1 else drawn


@lru_cache
def _exchanged(key: bytes) -> dict[str, str]:
    """For each listed name, the one that takes its place: the next in a secret order of its list."""
    orders = [sorted(names, key=lambda name: hmac.new(key, name.encode(), hashlib.sha256).digest()) for names in _LISTS]
    return {name.lower(): after.lower() for names in orders for name, after in zip(names, names[1:] + names[:1])}


def surrogate(kind: str, form: str, key: bytes, attempt: int = 0) -> str:
    """The plain form of an entity's surrogate."""
    draws = _Draws(key, kind, form, attempt)
    if kind == "ip":
        return ".".join(str(1 + draws.below(254)) for _ in range(4))
    if kind == "person":
        if form in _LISTED:
            return _exchanged(key)[form]
        # Short names have few surrogates; where those run out, longer ones follow.
        form += "an" * (attempt // 4)
        while True:
            out = "".join(_other_letter(c, draws) if c.isalpha() else c for c in form)
            if out not in _LISTED:
                return out
    if kind in ("email", "secret"):
        # Short forms have few surrogates too.
        form = (form[0] if form[0].isalnum() else "0") * (attempt // 4) + form
    kept = {"access_key": 4, "card": 1, "phone": 1}.get(kind, 0)
    hexadecimal = kind == "secret" and re.fullmatch("[0-9a-f]+", form)
    out = form[:kept]
    for c in form[kept:]:
        if hexadecimal:
            out += "0123456789abcdef"[draws.below(16)]
        else:
            out += str(draws.below(10)) if c.isdigit() else _other_letter(c, draws) if c.isalpha() else c
    if kind == "email":
        out = out[:out.rindex(".")] + form[form.rindex("."):]
    if kind == "card" and _luhn(form) == 0:
        out = next(out[:-1] + d for d in "0123456789" if _luhn(out[:-1] + d) == 0)
    return out


def _keystream(key: bytes, tag: bytes, length: int) -> bytes:
    blocks = (hmac.new(key, b"stream" + tag + i.to_bytes(4, "big"), hashlib.sha256).digest() for i in range(-(-length // 32)))
    return b"".join(blocks)[:length]


def sealed(text: str, key: bytes) -> str:
    """``text`` encrypted with the key.  Equal texts stay equal, so that sealed ones can be grouped and joined."""
    data = text.encode()
    tag = hmac.new(key, b"tag" + data, hashlib.sha256).digest()[:16]
    return (tag + bytes(a ^ b for a, b in zip(data, _keystream(key, tag, len(data))))).hex()


def opened(code: str, key: bytes) -> str:
    """The text that was :func:`sealed`."""
    tag, data = (raw := bytes.fromhex(code))[:16], raw[16:]
    return bytes(a ^ b for a, b in zip(data, _keystream(key, tag, len(data)))).decode()


def _rendered(kind: str, value: str, form: str) -> str:
    """A plain form in the spelling of ``value``."""
    if kind in ("card", "phone"):
        digits = iter(form)
        return "".join(next(digits) if c.isdigit() else c for c in value)
    if kind == "person":
        shown = re.sub(r"[^'’]+", lambda m: m[0].capitalize(), form)
        return shown.upper() if value.isupper() and len(value) > 1 else shown
    return form


def _detect(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, kind, plain(kind, text[start:end]))
                for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for start, end, kind in entities(text)]
        yield pa.RecordBatch.from_pylist([{"doc_id": i, "kind": kind, "form": sealed(form, key)} for i, kind, form in dict.fromkeys(rows)],
                                         pa.schema([("doc_id", batch.schema.field(0).type), ("kind", pa.string()), ("form", pa.string())]))


def _exceptions(found: DataFrame, key: bytes) -> DataFrame:
    """``kind, form, drawn`` of the entities that cannot have the first surrogate drawn for them; all forms are sealed."""
    def draw(kinds: pd.Series, forms: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([sealed(surrogate(k, opened(f, key), key, a), key) for k, f, a in zip(kinds, forms, attempts)], dtype=object)

    drawn = F.pandas_udf(draw, "string")
    known = stored(found.select("kind", "form").distinct(), "entities")
    drawing = known.where((F.col("kind") != "person") | ~F.col("form").isin(*[sealed(name, key) for name in _LISTED]))
    open_, given, exceptions, attempt = drawing, known.select("kind", F.col("form").alias("drawn")), None, 0
    while True:
        tried = stored(open_.select("kind", "form", drawn("kind", "form", F.lit(attempt)).alias("drawn")), "surrogates")
        winners = tried.groupBy("kind", "drawn").agg(F.min("form").alias("form")).join(given, ["kind", "drawn"], "left_anti")
        winners = stored(winners.select("kind", "form", "drawn"), "surrogates-given")
        if attempt:
            exceptions = winners if exceptions is None else exceptions.union(winners)
        open_ = stored(tried.join(winners, ["kind", "form"], "left_anti").select("kind", "form"), "surrogates-open")
        if open_.isEmpty():
            return exceptions if exceptions is not None else winners.limit(0)
        given, attempt = given.union(winners.select("kind", "drawn")), attempt + 1


def replace_personal_data(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text`` and their number in ``replaced`` (long).

    Texts without entities, null and empty ones included, stay as they are.  Entities never share a
    surrogate, and no surrogate is an entity of these documents, except that the names of ``GIVEN_NAMES``
    and initials change places.  Each word of a name counts in ``replaced``.  A column named ``replaced`` is replaced.
    """
    documents = documents.drop("replaced")
    suspect = F.col(text).rlike(_MAY_HOLD)
    found = stored(documents.where(suspect).select("doc_id", F.col(text)).mapInArrow(
        partial(_detect, key=key), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, kind string, form string"), "entities-found")
    held = found.join(_exceptions(found, key), ["kind", "form"])
    owner, drawn, new = (free_name(documents, n) for n in ("exceptions_of", "exceptions", "rewritten"))
    held = stored(held.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list(F.array("kind", "form", "drawn")).alias(drawn)), "surrogate-exceptions")

    def rewrite(texts: pd.Series, exceptions: pd.Series) -> pd.DataFrame:
        out, counts = [], []
        for value, special in zip(texts, exceptions):
            parts, at, count = [], 0, 0
            other = {(k, opened(f, key)): opened(d, key) for k, f, d in special} if special is not None else {}
            for start, end, kind in entities(value) if value else ():
                form = plain(kind, value[start:end])
                parts += [value[at:start], _rendered(kind, value[start:end], other.get((kind, form)) or surrogate(kind, form, key))]
                at, count = end, count + 1
            out.append("".join([*parts, value[at:]]) if value is not None else None)
            counts.append(count)
        return pd.DataFrame({"text": pd.Series(out, dtype=object), "replaced": counts})

    changed = F.pandas_udf(rewrite, "text string, replaced long")(F.when(suspect, F.col(text)), F.col(drawn))
    joined = documents.join(held, documents["doc_id"].eqNullSafe(held[owner]), "left").withColumn(new, changed)
    columns = [F.coalesce(f"{new}.text", F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in documents.columns]
    return joined.select(*columns, F.col(f"{new}.replaced").alias("replaced"))
