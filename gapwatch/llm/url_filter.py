"""URL filtering with allow and block rules, falling back to a classifier when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path, so it
generalises to unwanted sites that are not yet on a blocklist.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm import arrays, frames
from gapwatch.llm.columns import alias_columns, text_or_empty
from gapwatch.llm.logistic import LogisticModel, SparseRows, fit_logistic
from gapwatch.llm.words import mix64, rolling_hashes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_BUCKETS_PER_FIELD = 1 << 16


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def extract_host_and_path(url_column: str) -> dict[str, Column]:
    """Return `host` and `path` expressions for a URL column.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def train_url_model(
    labelled_urls: DataFrame, max_examples: int = 20_000, penalty: float = 1.0
) -> LogisticModel:
    """Fit the model on a sample of up to `max_examples` rows with `url` and `blocked` columns.

    Unlabelled and duplicate rows are dropped. With no examples, the model predicts a probability
    of 0.5 for every URL.
    """
    examples = (
        labelled_urls.select(
            *alias_columns(**extract_host_and_path("url")), F.col("blocked").cast("int")
        )
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("host", "path", "blocked"))
        .limit(max_examples)
        .toArrow()
    )
    hosts, paths, labels = (column.combine_chunks() for column in examples.columns)
    return fit_logistic(_extract_features(hosts, paths), labels.to_numpy(), penalty)


def classify_urls(
    pages: DataFrame,
    model: LogisticModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `block_probability`, `rule` and `verdict`.

    The longest matching rule takes precedence, with ties going to the first listed. If none
    matches, `rule` is null and the URL is blocked when its probability exceeds `threshold`. A URL
    that is null or has no `://` has an empty host and path, and gets the model's base rate. Rows
    are classified independently, so duplicates are kept and empty input gives empty output. Other
    columns are preserved unless an output column has the same name.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.StructArray:
        features = _extract_features(batch["host"], batch["path"])
        return arrays.make_struct_array(block_probability=model.probabilities(features))

    host, path = F.col("host"), F.col("path")
    scored = frames.with_computed_columns(
        pages.withColumns(extract_host_and_path("url")),
        score_batch,
        "block_probability double",
        text=F.concat(host, path),
        host=host,
        path=path,
    )
    rule_decisions = [
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    decision = F.coalesce(*rule_decisions, F.array(F.lit(None), model_verdict))
    return scored.withColumns({"rule": decision[0], "verdict": decision[1]})


def _extract_features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Return hashed n-gram counts, normalised per field so a long path can't outweigh the host."""
    rows, columns, values = [], [], []
    for field_index, field in enumerate((hosts, paths)):
        padded = pc.binary_join_element_wise("^", field.cast(pa.string()), "$", "")
        utf32_bytes = (
            arrays.strings_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
        )
        char_hashes = mix64(np.frombuffer(utf32_bytes, "<u4").astype(np.uint64))
        lengths = pc.utf8_length(padded).to_numpy()
        for ngram_length in _NGRAM_LENGTHS:
            counts = np.maximum(lengths - ngram_length + 1, 0)
            starts = arrays.concat_ranges(
                arrays.lengths_to_offsets(lengths)[:-1], counts
            )
            buckets = (
                rolling_hashes(char_hashes, ngram_length)[starts] % _BUCKETS_PER_FIELD
            )
            rows.append(np.repeat(np.arange(len(field)), counts))
            columns.append(buckets.view(np.int64) + field_index * _BUCKETS_PER_FIELD)
            values.append(1 / np.sqrt(counts[rows[-1]]))
    entries = map(np.concatenate, (rows, columns, values))
    return SparseRows(*entries, len(hosts), 2 * _BUCKETS_PER_FIELD)
