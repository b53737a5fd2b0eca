"""Replace personal data by surrogates: made-up values of the same type and shape.

The same entity gets the same surrogate everywhere (coreference), different
entities get different ones, and no surrogate is an entity of the corpus. A
keyed hash draws each surrogate; draws that collide are repeated until none do.
Names keep their gender and script, numbers their punctuation, card numbers
their check digit and addresses their host structure. A title or a common given
name before a surname tells a person; other mentions in the text, in full or in
part, are then known too.
"""

from __future__ import annotations

import bisect
import hashlib
import ipaddress
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeyline.llm.storage import stored

#: Forms of address that tell the gender of the name after them.
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "госпожа", "κυρία"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин", "κύριος"),
}
#: Given names by script and gender, and syllables that surnames are made of.
GIVEN = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("latin", "m"): ("Adrian", "David", "Felix", "Jonas", "Leon", "Martin", "Oscar", "Simon"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Игорь", "Максим", "Павел"),
    ("greek", "f"): ("Άννα", "Ελένη", "Ειρήνη", "Μαρία", "Σοφία"),
    ("greek", "m"): ("Γιώργος", "Νίκος", "Πέτρος", "Στέφανος"),
}
SYLLABLES = {
    "latin": ("bar", "den", "fal", "gor", "hel", "kin", "lam", "mor", "nev", "ral", "sten", "tov", "vik", "wen"),
    "cyrillic": ("бар", "вол", "гор", "дан", "кир", "лаз", "мор", "нев", "рад", "сол", "тар", "чер"),
    "greek": ("βαρ", "γαλ", "δημ", "καρ", "λαμ", "μαν", "παπ", "σαβ", "ταρ", "χρι"),
}
#: Common given names that are hardly ever anything else, besides those above.
COMMON = {
    "f": (
        "Amanda Amelia Andrea Angela Anne Barbara Beatrice Brigitte Camille Carmen Caroline Catherine Charlotte Christina Claudia Cynthia Deborah Diana "
        "Dorothy Elizabeth Emily Emma Eva Fatima Franziska Hannah Helen Ingrid Isabella Jennifer Jessica Johanna Karen Katharina Kimberly Linda Lisa "
        "Lucia Margaret Martha Michelle Monika Nancy Nicole Olivia Patricia Petra Rachel Rebecca Sabine Sandra Sarah Stephanie Susan Teresa Ursula"
    ),
    "m": (
        "Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel Dennis Dieter Donald Edward Eric Fernando Francisco "
        "Frederik George Gregory Hans Henry Jacob James Javier Jason Jeffrey Johannes John Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Lukas Luis "
        "Manuel Matthew Michael Miguel Mohammed Nicholas Patrick Paul Peter Philippe Pierre Richard Robert Ronald Stefan Steven Thomas Timothy William Wolfgang"
    ),
}


def _by_letter(words: list[str]) -> str:
    """A pattern for any of the words that tries only those with the right first letters."""
    ends = defaultdict(set)
    for word in words:
        ends[word[0]].add(word[1:])
    deeper = lambda rest: _by_letter(sorted(rest)) if len(rest) > 3 and all(rest) else f"(?:{'|'.join(sorted(rest, reverse=True))})"
    return f"(?:{'|'.join(first + deeper(rest) for first, rest in sorted(ends.items()))})"


GENDERS = {name: g for g, names in COMMON.items() for name in names.split()} | {name: g for (_, g), names in GIVEN.items() for name in names}
_GIVEN = "|".join(sorted(GENDERS, key=len, reverse=True))
_TITLE = "|".join(sorted((t for titles in TITLES.values() for t in titles), key=len, reverse=True))
_NAME = r"[^\W\d_]+(?:[-'’][^\W\d_]+)*"
ENTITY = re.compile(
    # Possessive and only from its beginning, so that a long run of letters is read once.
    rf"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    rf"|(?P<iban>(?<!\w)[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?(?!\w))"
    rf"|(?P<ssn>(?<![\w.+/-])(?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}}(?![\w-]|\.\d))"
    rf"|(?P<ipv6>(?<![\w:.])(?:[0-9A-Fa-f]{{0,4}}:){{2,7}}(?:(?:\d{{1,3}}\.){{3}}\d{{1,3}}|[0-9A-Fa-f]{{0,4}})(?![\w:]))"
    rf"|(?P<ip>(?<![\d.])(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\d.]*\d))"
    rf"|(?P<phone>(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}(?!\w))"
    rf"|(?P<card>(?<![\w.-])\d{{4}}(?:[ -]?\d{{4}}){{3}}(?![\w-]))"
    # Without a country code: 415-555-0134, then 030 1234567 and 01 23 45 67 89.
    rf"|(?P<american>(?<![\w.+/-])(?:1[ .-])?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}(?![\w-]|\.\d))"
    rf"|(?P<national>(?<![\w.+/-])(?:\(?0[1-9]\d{{1,3}}\)?[ /-]?\d{{3,4}}[ -]?\d{{3,5}}|0[1-9](?:[ .-]\d\d){{4}})(?![\w-]|\.\d))"
    rf"|(?<!\w)(?:(?P<title>{_TITLE})\.? )(?P<name>{_NAME}(?: {_NAME})?)"
    rf"|(?<![\w-])(?P<person>(?:{_GIVEN}) {_NAME})"
)
#: What has none of these characters or words can hold no entity.
_CALLED = [*_TITLE.split("|"), *GENDERS]
HINT = rf"[0-9@]|(?<![a-z])(?=[{''.join(sorted({word[0] for word in _CALLED}))}]){_by_letter(_CALLED)}"


def _script(text: str) -> str:
    first = text[0]
    return "cyrillic" if "Ѐ" <= first <= "ӿ" else "greek" if "Ͱ" <= first <= "Ͽ" or "ἀ" <= first <= "῿" else "latin"


def luhn(digits: str) -> int:
    """Check sum of a card number, 0 if its last digit fits."""
    doubled = [int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10


def iban(account: str) -> str:
    """An account number with the check digits (characters 3 and 4) that fit it."""
    digits = "".join(str(int(c, 36)) for c in account[4:] + account[:2] + "00")
    return f"{account[:2]}{98 - int(digits) % 97:02d}{account[4:]}"


def _ipv6(value: str) -> str | None:
    """The usual spelling of an address; None for times, scopes and the like."""
    try:
        address = ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return None if address.is_loopback or not re.search(r"\d", value) else address.compressed


def _patterned(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Entities that their form or a title tells."""
    for found in ENTITY.finditer(text):
        kind = found.lastgroup
        start, end = found.span(kind)
        value = found[kind]
        if kind == "name":
            words = value.split(" ")
            words = words if len(words) == 1 or words[1][0].isupper() and words[0][-2:] not in ("'s", "’s") else words[:1]
            if not words[0][0].isupper():
                continue
            value = re.sub("['’]s$", "", " ".join(words))
            gender = next(g for g, titles in TITLES.items() if found["title"] in titles)
            yield start, start + len(value), kind, f"{gender}:{value.lower()}"
        elif kind == "person":
            given, surname = value.split(" ")
            surname = re.sub("['’]s$", "", surname)
            if surname[0].isupper() and len(surname) > 1:
                yield start, start + len(given) + 1 + len(surname), "name", f"{GENDERS[given]}:{given} {surname}".lower()
        elif kind == "iban":
            account = value.replace(" ", "")
            if iban(account) == account:
                yield start, end, kind, account
        elif kind == "email":
            yield start, end, kind, value.lower()
        elif kind == "ipv6":
            if address := _ipv6(value):
                yield start, end, kind, address
        elif kind == "american":
            yield start, end, "phone", "1" + re.sub(r"\D", "", value)[-10:]
        elif kind != "ip" or all(int(x) < 256 for x in value.split(".")):
            yield start, end, "phone" if kind == "national" else kind, value if kind == "ip" else re.sub(r"\D", "", value)


class _People:
    """People by their full names and the parts of these, in the order in which a text names them."""

    def __init__(self, people: list[tuple[int, str]]):
        self.places = defaultdict(list)
        for start, who in people:
            for name in {who[2:], *who[2:].split(" ")}:
                self.places[name].append((start, who))
                self.places[who[:2] + name].append((start, who))

    def nearest(self, name: str, at: int) -> str | None:
        """Of the people that ``name`` fits, the one named last before ``at``, or else first after it."""
        fits = self.places.get(name)
        return fits and fits[max(0, bisect.bisect_right(fits, at, key=lambda x: x[0]) - 1)][1]


def entities(text: str | None) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and identity of each entity. Spellings and partial names of one entity share the identity."""
    text = text or ""
    found = list(_patterned(text))
    full = _People([(start, who) for start, _, kind, who in found if kind == "name" and " " in who])
    found = [(s, e, kind, kind == "name" and " " not in who and full.nearest(who, s) or who) for s, e, kind, who in found]
    people = [(start, who) for start, _, kind, who in found if kind == "name"]
    if people:
        names = {who[2:] for _, who in people}
        names |= {part for name in names for part in name.split(" ") if len(part) > 1}
        mention = re.compile(rf"(?<![\w-])(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?![\w-])", re.IGNORECASE)
        known = _People(people)
        taken = {at for start, end, *_ in found for at in range(start, end)}
        for other in mention.finditer(text):
            if other[0][0].isupper() and taken.isdisjoint(range(*other.span())) and (who := known.nearest(other[0].lower(), other.start())):
                found.append((*other.span(), "name", who))
    yield from sorted(found)


def surrogate(kind: str, identity: str, key: str, attempt: int = 0) -> str:
    """The identity of the surrogate that ``key`` gives to an entity at the ``attempt``-th draw."""
    drawn = hashlib.blake2b(f"{kind}:{identity}:{attempt}".encode(), key=key.encode()[:64], digest_size=64).digest()
    number = int.from_bytes(drawn, "big")

    def take(n: int) -> int:
        nonlocal number
        number, rest = divmod(number, n)
        return rest

    if kind == "name":
        gender, _, name = identity.partition(":")
        script, parts = _script(name), name.split(" ")
        surname = "".join(SYLLABLES[script][take(len(SYLLABLES[script]))] for _ in range(3 + attempt // 4))
        given = GIVEN[script, gender][take(len(GIVEN[script, gender]))].lower()
        return f"{gender}:{given + ' ' if len(parts) > 1 else ''}{surname}"
    if kind == "ip":
        return ".".join(str(1 + take(254)) for _ in range(4))
    if kind == "ipv6":
        return "2001:db8:" + ":".join(f"{1 + take(65535):x}" for _ in range(6))
    if kind == "email":
        user, _, host = identity.rpartition("@")
        other = lambda c: "0123456789"[take(10)] if c.isdigit() else "abcdefghijklmnopqrstuvwxyz"[take(26)] if c.isalpha() else c
        user = "".join(map(other, user[:40])) + ("" if attempt < 4 else str(attempt))
        return f"{user}@{''.join(map(other, host.rpartition('.')[0][:40]))}.example"
    if kind == "iban":
        other = lambda c: "0123456789"[take(10)] if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[take(26)]
        return iban(identity[:4] + "".join(map(other, identity[4:])))
    if kind == "ssn":
        return f"{100 + take(566)}{1 + take(99):02d}{1 + take(9999):04d}"
    fixed = 1 if kind == "card" else max(2 if identity[0] == "0" else 1, len(identity) - 10)  # the card's issuer, the country code or the start of an area code
    digits = identity[:fixed] + "".join(str(take(10)) for _ in identity[fixed:])
    if kind == "card" and luhn(identity) == 0:
        digits = digits[:-1] + next(d for d in "0123456789" if luhn(digits[:-1] + d) == 0)
    return digits


def written(kind: str, identity: str, like: str, replaced: str) -> str:
    """Write a surrogate the way the entity ``replaced`` was written: a part of a name gives the same part."""
    if kind == "iban":
        signs = iter(identity)
        return re.sub(r"\S", lambda _: next(signs), like)
    if kind in ("phone", "card", "ssn"):
        digits = iter(identity[-len(re.sub(r"\D", "", like)) :])
        return re.sub(r"\d", lambda _: next(digits), like)
    if kind == "name":
        parts, whole = identity[2:].split(" "), replaced[2:].split(" ")
        if len(whole) > 1 and " " not in like:
            parts = parts[:1] if like.lower() == whole[0] else parts[1:]
        identity = " ".join(part.capitalize() for part in parts)
    return identity.upper() if like.isupper() and len(like) > 1 else identity


def mapping(found: DataFrame, key: str) -> DataFrame:
    """kind, identity and ``replacement`` for each distinct entity, without collisions.

    Of entities that draw the same surrogate one keeps it; the others draw
    again, as do those that drew an entity of the corpus.
    """
    draw = F.udf(lambda kind, identity, attempt: surrogate(kind, identity, key, attempt))
    drawn = lambda rows: rows.withColumn("replacement", draw("kind", "identity", "attempt"))
    known = stored(found.select("kind", "identity").distinct(), "entities")
    current = stored(drawn(known.withColumn("attempt", F.lit(0))), "surrogates")
    while True:
        keepers = current.groupBy("kind", "replacement").agg(F.min("identity").alias("keeper"))
        taken = known.select("kind", F.col("identity").alias("replacement"), F.lit(True).alias("taken"))
        judged = current.join(keepers, ["kind", "replacement"]).join(taken, ["kind", "replacement"], "left")
        judged = judged.withColumn("again", (F.col("identity") != F.col("keeper")) | F.coalesce("taken", F.lit(False)))
        judged = stored(judged.select("kind", "identity", "attempt", "replacement", "again"), "surrogates")
        if judged.where("again").isEmpty():
            return judged.select("kind", "identity", "replacement")
        redrawn = drawn(judged.where("again").select("kind", "identity", (F.col("attempt") + 1).alias("attempt")))
        current = judged.where("not again").select("kind", "identity", "attempt", "replacement").union(redrawn)
        current = stored(current, "surrogates")


def _found(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *pair) for i, text in enumerate(batch.column("text").to_pylist()) for pair in {x[2:] for x in entities(text)}]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash").take(at), batch.column("text_bytes").take(at), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())],
                names=["text_hash", "text_bytes", "kind", "identity"],
            )

    text = F.col("text").cast("string")
    rows = docs.where(text.rlike(HINT)).select(F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("text_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "text_hash long, text_bytes int, kind string, identity string")


def _replaced(texts: pd.Series, tables: pd.Series) -> pd.Series:
    out = []
    for text, table in zip(texts, tables):
        if table is None:
            out.append(text)
            continue
        known = {(row["kind"], row["identity"]): row["replacement"] for row in table}
        parts, at = [], 0
        for start, end, kind, identity in entities(text):
            parts += [text[at:start], written(kind, known[kind, identity], text[start:end], identity)]
            at = end
        out.append("".join(parts) + text[at:])
    return pd.Series(out, dtype=object)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with each entity in ``text`` replaced, and ``entities``, the number of distinct ones.

    All rows stay. Texts without entities, null and empty ones included, are
    unchanged. Equal keys give equal surrogates for the same corpus. An input
    column named ``entities`` is replaced.
    """
    docs = docs.drop("entities")
    found = stored(_found(docs).distinct(), "found")
    table = F.collect_list(F.struct("kind", "identity", "replacement")).alias("_table")
    tables = found.join(mapping(found, key), ["kind", "identity"]).groupBy("text_hash", "text_bytes").agg(table)
    match = (F.xxhash64(docs["text"]) == tables["text_hash"]) & (F.octet_length(docs["text"]) == tables["text_bytes"])
    joined = docs.join(tables, match, "left")
    text = F.when(F.col("_table").isNotNull(), F.pandas_udf(_replaced, "string")(docs["text"].cast("string"), F.col("_table"))).otherwise(docs["text"])
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("_table"), F.lit(0)).alias("entities"))
