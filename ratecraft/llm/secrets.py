"""Secrets in texts: keyword prefilter, patterns only at keyword hits, then checksums.

One Aho-Corasick pass over the lower-cased text finds every keyword; a
pattern is tried only where one of its keywords starts.  Long hexadecimal
runs have no keyword, so one scan by character class finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ratecraft.llm.common import hex_digest, read_table, whole_texts

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


def _has_crc(found: re.Match) -> bool:
    """Whether a prefixed access token ends in the base-62 CRC-32 of its random part."""
    body = found[1]
    value, digits = zlib.crc32(body[:-6].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == body[-6:]


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


#: Kinds in the order in which spans of equal start are listed.  ``hex`` has no keyword.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        lambda found: len(found[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 20),
    Kind("hex", (), re.compile("[0-9a-f]{24,}"), lambda found: True),
    Kind(
        "code_host",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        _has_crc,
    ),
    Kind("package_host", ("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _has_crc),
)


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for rank, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            automaton.add_word(keyword, (len(keyword), rank))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; per kind leftmost and without overlap.

    A match that fails its length or checksum is no secret, but still covers its characters.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lower-cased
        lowered = text.translate(ASCII_LOWER)
    found = [(m.start(), rank, m.end()) for rank, kind in enumerate(KINDS) if not kind.keywords for m in kind.pattern.finditer(text)]
    ends = [0] * len(KINDS)
    for start, rank in sorted((last + 1 - size, rank) for last, (size, rank) in _keywords().iter(lowered)):
        if start >= ends[rank] and (match := KINDS[rank].pattern.match(text, start)):
            ends[rank] = match.end()
            if KINDS[rank].accept(match):
                found.append((start, rank, match.end()))
    return [(KINDS[rank].name, start, end) for start, rank, end in sorted(found)]


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Spans of every secret of a text, in code points; none for a null."""
    spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text)] for text in whole_texts(texts)]
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array(spans, pa.list_(fields))


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with every secret, or run of overlapping secrets, replaced by ``mark``."""
    kept, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            kept += [text[done:start], mark]
        done = max(done, end)
    return "".join([*kept, text[done:]])


@F.arrow_udf(StringType())
def _redact(texts: pa.Array) -> pa.Array:
    return pa.array([None if text is None else redacted(text) for text in texts.to_pylist()], pa.string())


def redact_secrets(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, with the secrets in ``text`` replaced and ``n_chars`` set anew.

    Null and empty texts stay as they are, and ``n_chars`` changes only where a text did.
    """
    clean = documents.select("*", _redact("text").alias("__clean"))
    columns = {"text": F.col("__clean")}
    if "n_chars" in documents.columns:
        changed = F.col("__clean") != F.col("text")
        columns["n_chars"] = F.when(changed, F.length("__clean").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumns(columns).select(documents.columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per plain kind, a digest of their spans, and all spans.

    Spans read kind:start:end.  ``base_sha256`` covers assignments, access
    keys and hexadecimal runs; ``spans`` adds tokens with a valid checksum.
    """
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        hex_digest(listed(base)).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
