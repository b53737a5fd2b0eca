"""Find credentials in documents with a random forest that knows the usual false alarms.

Candidates are all long runs of key-like characters, and whatever is assigned to
a name like ``password``, however short. What sets a secret apart from a file
digest, an id, a placeholder or a long word are its length, how its characters
follow each other, how much of it dictionary words cover, where the document
comes from, and the words next to it. A forest learns this from labelled
findings and keeps the candidates that look like secrets.
"""

from __future__ import annotations

import base64
import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journeyline.llm.storage import stored

RUN = re.compile(r"[A-Za-z0-9_+/\-]{14,}={0,2}")
#: Characters looked at on each side of a candidate.
AROUND = 40
SECRET_WORDS = {"token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "access_key", "secret_key", "auth", "bearer", "credential", "credentials", "private", "client_secret"}
#: A value after a secret word: all that is quoted, or else up to the next blank.
ASSIGNED = re.compile(
    rf"(?<![^\W_])(?:{'|'.join(sorted(SECRET_WORDS, key=len, reverse=True))})[\w.-]{{0,30}}[\"']?[ \t]{{0,3}}(?::=|=>|[:=])[ \t]{{0,3}}"
    r"(?:\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|(?P<bare>[^\s\"'<>,;]+))",
    re.IGNORECASE,
)
DIGEST_WORDS = {"commit", "sha", "sha1", "sha256", "md5", "digest", "checksum", "hash", "etag", "uuid", "guid", "revision", "integrity", "blob", "tree"}
SAMPLE_WORDS = {"example", "sample", "dummy", "placeholder", "test", "fake", "changeme", "your", "xxx", "todo"}
FEATURES = [
    "length", "digits", "uppers", "symbols", "code", "turns", "surprise", "distinct", "covered", "hex_only",
    "assigned", "quoted", "secret_word", "digest_word", "sample_word", "test_path", "docs_path", "path_depth",
]
THRESHOLD = 0.5
MASK = "[SECRET]"
#: Secrets of this length are masked wherever a text repeats them, shorter ones only where they were found.
UNMISTAKABLE = 8


@lru_cache(maxsize=1)
def dictionary(path: str) -> frozenset[str]:
    """Words of four letters and more in a rank file, where whole words start with a space."""
    with open(path, "rb") as lines:
        tokens = (base64.b64decode(line.split()[0]) for line in lines)
        return frozenset(t[1:].decode().lower() for t in tokens if t[:1] == b" " and len(t) > 4 and t[1:].isalpha())


@lru_cache(maxsize=1)
def transitions(path: str) -> dict[str, float]:
    """Surprise (bits) of each letter after the one before it, from the dictionary."""
    pairs: dict[str, int] = {}
    firsts: dict[str, int] = {}
    for word in dictionary(path):
        for a, b in zip(word, word[1:]):
            pairs[a + b] = pairs.get(a + b, 0) + 1
            firsts[a] = firsts.get(a, 0) + 1
    return {pair: math.log2((firsts[pair[0]] + 26) / (n + 1)) for pair, n in pairs.items()}


def covered(value: str, words: frozenset[str]) -> float:
    """Share of the characters in dictionary words, taking the longest from left to right."""
    at, hit, low = 0, 0, value.lower()
    while at < len(low) - 3:
        for size in range(min(14, len(low) - at), 3, -1):
            if low[at : at + size] in words:
                hit, at = hit + size, at + size
                break
        else:
            at += 1
    return hit / len(low)


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def features(before: str, value: str, after: str, path: str | None, vocabulary: str) -> list[float]:
    """Numbers for one candidate, in the order of ``FEATURES``."""
    size, low, bits = len(value), value.lower(), transitions(vocabulary)
    near = re.findall(r"[a-z_]+\d*", (before[-AROUND:] + " " + after[:AROUND]).lower())
    beside = set(near) | {part for word in near for part in word.split("_")}
    folders = [x for x in re.split(r"[/\\]", (path or "").lower()) if x]
    kinds = [_kind(c) for c in value]
    return [
        float(min(size, 200)),
        kinds.count(2) / size,
        kinds.count(1) / size,
        kinds.count(3) / size,
        float(any(c in "()[]{}<>$% " for c in value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        sum(bits.get(a + b, 10.0) for a, b in zip(low, low[1:])) / size,
        len(set(value)) / min(size, 40),
        covered(value, dictionary(vocabulary)),
        float(bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value)) and not value.isdigit()),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before[-1:] in ("'", '"')),
        float(bool(beside & SECRET_WORDS)),
        float(bool(beside & DIGEST_WORDS)),
        float(bool(beside & SAMPLE_WORDS) or any(x in low for x in ("example", "xxxx", "changeme"))),
        float(any("test" in x or "fixture" in x for x in folders)),
        float(any(x.startswith(("doc", "example", "readme")) for x in folders)),
        float(len(folders)),
    ]


def found_in(text: str | None) -> Iterator[tuple[int, int]]:
    """Start and end of every candidate, none of which overlap."""
    text, assigned = text or "", []
    for found in ASSIGNED.finditer(text):
        assigned.append(found.span(found.lastgroup))
    at = iter([*assigned, (len(text) + 1, 0)])
    start, end = next(at)
    for run in RUN.finditer(text):
        while end and end <= run.start():
            yield start, end
            start, end = next(at)
        if run.end() <= start:
            yield run.span()
    while end:
        yield start, end
        start, end = next(at)


def starter_findings(spark: SparkSession, vocabulary: str, count: int = 6_000, seed: int = 0) -> DataFrame:
    """Labelled findings (before, value, after, path, label) to begin with, before own ones are at hand.

    Half are random keys in the formats and places where secrets turn up; the
    others are the same kinds of strings where they are harmless, or long words
    and numbers. All of them are made up.
    """
    pick = random.Random(seed)
    words = sorted(dictionary(vocabulary))
    text = lambda alphabet, size: "".join(pick.choices(alphabet, k=size))
    hexes, upper, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    some = lambda n: " ".join(pick.choices(words, k=n))
    rows = []
    for i in range(count):
        keys = [text(hexes, pick.choice([16, 18, 24, 32, 40, 64])), text(mixed, pick.randint(16, 64)), text(mixed + "+/", 40), text(upper, pick.randint(16, 32))]
        key = pick.choice([*keys, keys[0].upper()])
        path = pick.choice([None, "src", "src/app/settings.py", "config/prod.env", "pages/index.html", "notes.txt"])
        if i % 4 == 1:  # a password that somebody made up, or a row of letters that a service did
            word = pick.choice(words)
            leet = word.translate(str.maketrans("aeiost", "431057")) if pick.random() < 0.5 else word.capitalize()
            chosen = [leet + pick.choice("!&#*?-_.") + text("0123456789", pick.randint(1, 4)), leet + text("0123456789", pick.randint(1, 4)) + pick.choice(["", "!", "?"])]
            chosen += [leet + pick.choice("-_.") + pick.choice(words), text(mixed + "!#*&%@", pick.randint(6, 16)), text("abcdefghijklmnopqrstuvwxyz", 16)]
            name = pick.choice(["password", "passwd", "pwd", "PASSWORD", "DB_PASSWORD", "secret", "token", "auth"])
            before, after = pick.choice([(f'{name} = "', '"'), (f"{name}=", "\n"), (f"{name}: ", " "), (f"{name}='", "'")])
            rows.append((f"{some(2)} {before}", pick.choice(chosen), f"{after} {some(2)}", path, 1))
            continue
        if i % 4 == 2 and pick.random() < 0.6:  # what else is assigned to such names
            name = pick.choice(sorted(SECRET_WORDS))
            harmless = ["None", "null", "true", "false", "string", "str", "required", "getToken()", "os.environ[", "$PASSWORD", "${TOKEN}", "{{", "%s", "***", "****", "1", "..."]
            value = pick.choice([pick.choice(harmless), pick.choice(words), text("0123456789", pick.randint(1, 4)), f"get_{pick.choice(words)}()", f"self.{pick.choice(words)}"])
            rows.append((f"{some(2)} {name}{pick.choice([': ', ' = ', '='])}", value, " " + some(2), path, 0))
            continue
        if i % 2:
            name = pick.choice(sorted(SECRET_WORDS))
            name = pick.choice([name, name.upper()])
            before = f"{some(3)} " + pick.choice([f'{name} = "', f"{name}=", f"{name}: ", f"{name}:'", f"{name} "])
            if pick.random() < 0.35:
                before, key = some(4) + " ", pick.choice(["AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-"]) + text(upper if pick.random() < 0.7 else mixed, pick.choice([16, 24, 36]))
            rows.append((before, key, pick.choice(['" ', " ", "' ", "\n"]) + some(3), path, 1))
            continue
        plain = [
            (some(3) + " ", "".join(pick.choices(words, k=3))),
            (some(3) + " ", text("abcdefghijklmnopqrstuvwxyz", pick.randint(14, 24))),
            (some(3) + " ", "".join(text("aeiou", 1) + text("bcdfglmnrst", pick.randint(1, 2)) for _ in range(pick.randint(6, 12)))),
            (some(3) + " ", pick.choice("-_/").join(pick.choices(words, k=3))),
            (some(3) + " ", text("0123456789", pick.randint(14, 20))),
            (some(2) + f" {pick.choice(sorted(DIGEST_WORDS))}{pick.choice([' ', ': ', '=', ':'])}", key),
            (f"{pick.choice(sorted(SECRET_WORDS))} = \"", pick.choice(["your-", "example-", "changeme-", "dummy_"]) + pick.choice(words) + "-" + pick.choice(words)),
            (some(2) + " ", pick.choice("x-*_=/+").replace("*", "-") * pick.randint(14, 60)),
        ]
        before, value = pick.choice(plain)
        value = value.upper() if pick.random() < 0.2 else value
        rows.append((before, value, " " + some(3), pick.choice([path, "tests/fixtures/data.json", "docs/readme.md"]), 0))
    return spark.createDataFrame(rows, "before string, value string, after string, path string, label int")


def train(findings: DataFrame, vocabulary: str, seed: int = 0) -> PipelineModel:
    """Fit the forest on labelled findings (before, value, after, path, label 0 or 1)."""

    @F.udf("array<double>")
    def measured(before, value, after, path):
        return features(before or "", value, after or "", path, vocabulary)

    known = findings.where("length(value) > 0 and label in (0, 1)")
    rows = known.select(measured("before", "value", "after", "path").alias("x"), F.col("label").cast("double").alias("label"))
    rows = stored(rows, "findings").select("label", *[F.col("x")[i].alias(c) for i, c in enumerate(FEATURES)])
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, labelCol="label", featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def text_key(column: str) -> list[Column]:
    """What tells a text from others."""
    return [F.xxhash64(column).alias("text_hash"), F.octet_length(column).alias("text_bytes")]


def candidates(docs: DataFrame, vocabulary: str, path: str | None = None) -> DataFrame:
    """Every candidate of every text with its place and features.

    Columns: doc_id, text_hash, text_bytes, ``start`` and ``value``, then ``FEATURES``.
    ``path`` names the column of ``docs`` that tells where a document comes from.
    """
    names = ["doc_id", "text_hash", "text_bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, values, x = [], [], [], []
            for i, (text, where) in enumerate(zip(batch.column("text").to_pylist(), batch.column("path").to_pylist())):
                for s, e in found_in(text):
                    rows.append(i)
                    starts.append(s)
                    values.append(text[s:e])
                    x.append(features(text[max(0, s - AROUND) : s], text[s:e], text[e : e + AROUND], where, vocabulary))
            columns = [batch.column(c).take(pa.array(rows, pa.int64())) for c in names]
            measured = [pa.array(c, pa.float64()) for c in zip(*x)] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int64()), pa.array(values, pa.string()), *measured], names=[*names, "start", "value", *FEATURES])

    text = F.col("text").cast("string")
    where = F.col(path).cast("string") if path else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *text_key("text"), text.alias("text"), where.alias("path"))
    schema = "doc_id long, text_hash long, text_bytes int, start long, value string, " + ", ".join(f"{c} double" for c in FEATURES)
    return rows.mapInArrow(run, schema)


def secrets(docs: DataFrame, model: PipelineModel, vocabulary: str, path: str | None = None) -> DataFrame:
    """doc_id, text_hash, text_bytes, ``start`` (characters), ``value`` and ``probability`` of each secret.

    Null and empty texts hold none; repeated rows give repeated findings.
    """
    out = model.transform(candidates(docs, vocabulary, path)).withColumn("likely", vector_to_array("probability")[1])
    return out.where(F.col("likely") >= THRESHOLD).select("doc_id", "text_hash", "text_bytes", "start", "value", F.col("likely").alias("probability"))


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each secret of ``found`` replaced by ``MASK`` in ``text``; all rows and columns stay."""
    last_first = F.sort_array(F.collect_set(F.struct("start", F.length("value").alias("n"), "value")), asc=False)
    values = found.groupBy(F.col("text_hash").alias("_hash"), F.col("text_bytes").alias("_bytes")).agg(last_first.alias("_values"))
    match = (F.xxhash64(docs["text"]) == F.col("_hash")) & (F.octet_length(docs["text"]) == F.col("_bytes"))
    cut = lambda text, x: F.concat(F.left(text, x["start"].cast("int")), F.lit(MASK), F.substr(text, (x["start"] + x["n"] + 1).cast("int")))
    masked = F.aggregate("_values", docs["text"].cast("string"), cut)
    longest_first = F.sort_array(F.transform("_values", lambda x: F.struct(x["n"].alias("n"), x["value"].alias("value"))), asc=False)
    again = F.filter(longest_first, lambda x: x["n"] >= UNMISTAKABLE)
    masked = F.aggregate(again, masked, lambda text, x: F.replace(text, x["value"], F.lit(MASK)))
    text = F.when(F.col("_values").isNull(), docs["text"]).otherwise(masked).alias("text")
    joined = docs.join(values, match, "left")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns])
