"""Bag-of-words representation of texts, using hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gapwatch.llm import arrays
from gapwatch.llm.words import TokenizedTexts


@dataclass(frozen=True)
class TermCounts:
    """The distinct `terms` of each text, their `counts`, and the texts' `lengths` in terms.

    A term is a lowercased sequence of letters, marks and digits, identified by its 64-bit hash.
    """

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count terms per text. Each text's terms are sorted by hash, regardless of batching."""
        words = TokenizedTexts.terms(texts)
        return cls.of_hashes(words.hashes().view(np.int64), words.bounds)

    @classmethod
    def of_hashes(cls, terms: np.ndarray, bounds: np.ndarray) -> TermCounts:
        """Count already hashed terms. Sorts each text's slice of `terms` in place."""
        for text_terms in np.split(terms, bounds[1:-1]):
            text_terms.sort()
        run_bounds = arrays.run_offsets(terms, arrays.segment_ids(bounds))
        counts = np.diff(run_bounds).astype(np.int32)
        return cls(
            terms[run_bounds[:-1]],
            counts,
            run_bounds.searchsorted(bounds),
            np.diff(bounds),
        )
