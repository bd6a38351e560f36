"""Secret detection and redaction: known formats by regex, unknown ones by token efficiency.

A BPE vocabulary trained on natural language and code encodes them at three to five characters per
token, while random keys split into tokens of one or two characters. Hashes and identifiers can be
just as random without being secret, so they are excluded first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import pack_columns, text_or_empty, unpack_columns

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Each pattern has a single capture group, which matches the secret.
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT = rf"""{_SECRET_NAME}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_PATTERNS = {
    "assign": re.compile(_ASSIGNMENT, re.ASCII),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"([0-9a-f]{24,})"),
}
_MIN_SECRET_LENGTH = 6

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?:0x)?(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128})
    | [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}    # UUID
    | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+        # subresource integrity
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                             # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                              # content address
    | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}                    # account or parcel number
    """,
    re.VERBOSE,
)
# One part of a name or path: a lowercase, camel-case or uppercase word, then optional digits.
# Letter runs longer than typical words fall through to the token efficiency check.
_NAME_PART = re.compile(
    r"(?:[a-z]{,23}+(?:[A-Z][a-z]{2,23}+)*+|[A-Z][a-z]|[A-Z]{,23}+)[0-9]*+"
)
# BPE merging takes quadratic time, so long strings are encoded in chunks.
_ENCODE_CHUNK_SIZE = 512

_SECRETS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Detects known secret formats and long strings with few characters per token.

    An assignment's span covers only its value, or starts at the keyword with `whole_assignments`.
    """

    vocabulary: bytes
    shortest_random: int = 20
    characters_per_token: float = 2.0
    whole_assignments: bool = False

    @classmethod
    def from_file(cls, path: str, **options: float | bool) -> SecretScanner:
        """Create a scanner from a tiktoken rank file, which only the driver needs to access."""
        return cls(Path(path).read_bytes(), **options)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the row index, text and sorted spans for each text that contains secrets."""
        candidate_regex = re.compile(
            f"{_KEY_CHARACTER}{{{self.shortest_random},}}={{0,2}}"
        )
        span_group = 0 if self.whole_assignments else 1
        # Prefilter with one Arrow regex pass so most texts are never converted to Python strings.
        prefilter = "|".join(
            regex.pattern for regex in (*_PATTERNS.values(), candidate_regex)
        )
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter)
        ).tolist():
            text = texts[row_idx].as_py()
            matches = [
                (kind, match)
                for kind, pattern in _PATTERNS.items()
                for match in pattern.finditer(text)
                if len(match[1]) >= _MIN_SECRET_LENGTH
            ]
            spans = [(kind, *match.span(span_group)) for kind, match in matches]
            matched_spans = {match.span(1) for _, match in matches}
            spans += [
                ("random", *match.span())
                for match in candidate_regex.finditer(text)
                if match.span() not in matched_spans
                and self._is_random(match[0].rstrip("="))
            ]
            if spans:
                yield row_idx, text, sorted(spans, key=lambda span: span[1])

    def _is_random(self, value: str) -> bool:
        if _is_non_secret(value):
            return False
        encode = _load_encoding(self.vocabulary).encode_ordinary
        starts = range(0, len(value), _ENCODE_CHUNK_SIZE)
        n_tokens = sum(
            len(encode(value[start : start + _ENCODE_CHUNK_SIZE])) for start in starts
        )
        return len(value) < self.characters_per_token * n_tokens


def with_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in the full `text`.

    Offsets are zero-based code point positions, end exclusive. Spans of different kinds may
    overlap. They are sorted by start, then in `KINDS` order.

    Null or empty text has no secrets. Rows are scanned independently, so duplicates are preserved
    and empty input produces empty output. Other columns pass through, but an existing `secrets`
    column is replaced.
    """

    def scan_batch(batch: pa.RecordBatch) -> pa.StructArray:
        spans_by_row = {
            row_idx: spans for row_idx, _, spans in scanner.scan(batch["text"])
        }
        secrets = [spans_by_row.get(row_idx, []) for row_idx in range(len(batch))]
        return arrays.make_struct_array(secrets=pa.array(secrets, _SECRETS_ARROW_TYPE))

    text = text_or_empty("text")
    return frames.with_computed_columns(
        docs, scan_batch, f"secrets {_SECRETS_SCHEMA}", text=text
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in `text` with the placeholder, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without secrets are unchanged.
    """

    def redact_batch(batch: pa.RecordBatch) -> pa.StructArray:
        redacted: list[str | None] = [None] * len(batch)
        for row_idx, text, spans in scanner.scan(batch["text"]):
            redacted[row_idx] = placeholder.join(_text_outside_spans(text, spans))
        return arrays.make_struct_array(redacted=pa.array(redacted, pa.string()))

    text = text_or_empty("row.text")
    df = frames.with_computed_columns(
        pack_columns(docs), redact_batch, "redacted string", text=text
    )
    redacted_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    return unpack_columns(df.select(redacted_row.alias("row")))


def _text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _is_non_secret(value: str) -> bool:
    """Return whether a string is a hash, an identifier, a name or a path composed of these."""
    return bool(_NON_SECRET_PATTERN.fullmatch(value)) or all(
        _NON_SECRET_PATTERN.fullmatch(segment)
        or all(map(_NAME_PART.fullmatch, re.split("[_+-]", segment)))
        for segment in value.split("/")
    )


@lru_cache(maxsize=2)
def _load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    # Standard pre-tokenization into letters, digits and symbols, for strings without whitespace.
    regex = r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+"
    return tiktoken.Encoding(
        "secret-scan", pat_str=regex, mergeable_ranks=ranks, special_tokens={}
    )
