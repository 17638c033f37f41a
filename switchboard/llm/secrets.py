"""Secrets left in texts: passwords, keys and tokens.

Three patterns find what gives itself away by its form: an assignment to a telling name, an access
key id and long hexadecimal runs. Others only show by what they are assigned to, so source code and
configuration files are read as pairs of a name and a literal:

* ``name = "x"``, ``name: x``, ``"name" => 'x'``, ``name := x`` and ``--name=x``,
* with a type, ``name: str = "x"``, and by key, ``env["name"] = "x"``,
* in XML, ``<add key="name" value="x"/>`` and ``<name>x</name>``.

Literals may have a prefix, escaped or triple quotes, and parts joined by ``+``. A name may also be given
another name; literals are followed through such constants to every name that they reach. A literal counts
as a secret if one of those names is sensitive and the literal looks random enough, for its length, for that
name. The time that this takes grows in proportion to the text, whatever the text is.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.tables import read_corpus

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18
KINDS = ("assign", "access", "hex", "named")

# A name, perhaps quoted or in brackets and with a type, and an assignment sign. Names are taken whole, so that a long run
# of letters is read once.
STATEMENT = re.compile(r"""(?<![\w$.-])([\w$.-]++)["'`\]]*+[\x20\t]*+(?::[\x20\t]*+[\w.<>\[\]|?]++[\x20\t]*+(?==))?(?::=|=>|[:=])[\x20\t]*+""", re.A)
STRING = re.compile(r"""(?:[fFrRbBuU]{1,2}(?=["']))?(?:\"{3}([\s\S]*?)\"{3}|'{3}([\s\S]*?)'{3}"""
                    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`)""")
JOINED = re.compile(r"\s*+\+\s*+")
BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>]++""")
ELEMENT = re.compile(r"<([\w.:-]++)>([^<>\n]++)</", re.A)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+", re.A)

# How random, from 0 to 1, a literal must look to be a secret, by the words of the name that it reaches. After
# "password" whatever is not made of words will do; a "key" is often an identifier or a number.
LEAST_RANDOM = {**dict.fromkeys(("password", "passwd", "passphrase", "pwd", "secret"), 0.45),
                **dict.fromkeys(("credential", "credentials", "token", "apikey", "auth"), 0.55),
                **dict.fromkeys(("key", "signature"), 0.65)}
SENSITIVE = re.compile("|".join(LEAST_RANDOM), re.I)
# Letters that read like a word: with vowels, and hardly ever four consonants in a row.
SPOKEN = re.compile(r"(?=.*[aeiou])(?!.*(?!ngth|ghts)[^aeiouy]{4})", re.I)


def least_random(name: str) -> float | None:
    """How random a literal must look to be a secret if it is assigned to ``name``; none if the name is not sensitive."""
    return min((LEAST_RANDOM[w] for x in WORD.findall(name) if (w := x.lower()) in LEAST_RANDOM), default=None)


def randomness(literal: str) -> float:
    """Entropy as a share of the most that the literal's length and characters allow, less for what reads like words.

    0 for literals of less than 8 characters or with spaces. Digits alone count half.
    """
    if len(literal) < 8 or " " in literal:
        return 0.0
    alphabet = 16 if re.fullmatch("[0-9a-f]+|[0-9A-F]+", literal) else sum(
        n for p, n in (("[a-z]", 26), ("[A-Z]", 26), ("[0-9]", 10), ("[^A-Za-z0-9]", 2)) if re.search(p, literal))
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    words = WORD.findall(literal)
    spoken = sum(len(w) for w in words if len(w) >= 4 and w.isalpha() and SPOKEN.match(w) and (w[1:].islower() or literal.isupper()))
    spoken += sum(map(len, re.findall(r"(?<![A-Za-z0-9])(?:[A-Za-z]?[a-z]{1,2}|[A-Z]{2,})(?![A-Za-z0-9])", literal)))
    if spoken < (0.35 if len(literal) < 20 else 0.5) * len(literal):  # random letters form a short word now and then
        spoken = 0
    else:                             # short words and signs between words belong to them, as in getUserById
        spoken = sum(len(w) for w in words if w.isalpha() and (len(w) < 4 or SPOKEN.match(w))) + len(re.findall("[^A-Za-z0-9]", literal))
    return bits / math.log2(min(len(literal), alphabet)) * (1 - spoken / len(literal)) * (1.0 if re.search("[A-Za-z]", literal) else 0.5)


@dataclass(slots=True)
class Pair:
    """A name and the literal or the other name that it is given."""

    name: str
    spans: list[tuple[int, int]]      # of the literal, or of its parts if it is joined from several
    other: str | None = None          # a word without quotes, which may be a constant


def pairs_of(text: str) -> list[Pair]:
    """All assignments of a text in order."""
    pairs, at, end = [], 0, 0
    while statement := STATEMENT.search(text, at):
        pair, at = Pair(statement[1], []), statement.end()
        while string := STRING.match(text, at):
            pair.spans.append(string.span(string.lastindex))
            at = string.end()
            if not (joined := JOINED.match(text, at)):
                break
            at = joined.end()
        if not pair.spans:
            if not (word := BARE.match(text, at)):
                continue
            pair.spans, pair.other, at = [word.span()], word[0], word.end()
        if pair.name == "value" and pairs and pairs[-1].name in ("key", "name", "id") and not re.search("[>\n]", text[end:statement.start()]):
            pair.name = text[slice(*pairs[-1].spans[0])]
        pairs.append(pair)
        end = at
    elements = [Pair(m[1], [m.span(2)], m[2]) for m in ELEMENT.finditer(text)]
    return sorted(pairs + elements, key=lambda p: p.spans[0]) if elements else pairs


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, also through constants, wherever in the text these are defined."""
    if not SENSITIVE.search(text):
        return []
    pairs = pairs_of(text)
    defined: dict[str, list[int]] = {}
    for i, pair in enumerate(pairs):
        defined.setdefault(pair.name, []).append(i)
    reached: dict[int, int] = {}
    found = set()
    for i, pair in enumerate(pairs):
        way, at = {}, i
        while at not in reached and at not in way:
            way[at] = True
            if places := defined.get(pairs[at].other):  # the last definition before this place, or else the first after it
                at = places[max(0, bisect_left(places, at) - 1)]
        source = reached.get(at, at)
        reached.update(dict.fromkeys(way, source))
        if (least := least_random(pair.name)) and randomness("".join(text[a:b] for a, b in pairs[source].spans)) >= least:
            found.update(span for span in pairs[source].spans if span[0] < span[1])
    return sorted(found)


def spans_of(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all secrets in order; ``kind`` is a place in ``KINDS``."""
    found = [(*m.span(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS] if "AKIA" in text else []
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
        found += [(*span, 3) for span in named_literals(text)]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, an array of ``kind, start, end`` in code points, for every document. Null texts have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans_of(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "found"])

    return (docs.select(F.col(key).cast("long"), F.col(text))
            .mapInArrow(scan, "doc_id long, found array<struct<kind: string, start: long, end: long>>"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of those that patterns find."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return secrets(read_corpus(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(F.expr(joined.format("filter(found, s -> s.kind != 'named')")), 256).alias("base_sha256"),
        F.expr(joined.format("found")).alias("spans"))
