"""Weighted MinHash document signatures using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lowercased words weighted by term frequency. Two bags produce the same sample with probability
equal to their generalised Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum
weights. A signature depends only on its own text, so no shuffle is needed, and stored signatures are comparable
across runs that use the same ``samples`` and ``seed``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    as_lists,
    hash_strings,
    splitmix64_finalize,
    sliced_udf,
    split_words,
)
from wickline.llm.columns import null_to_empty
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLES = 64
# Random draws are reused for words shared by texts in the same slice, so larger slices need fewer draws overall.
_SLICE_BYTES = 4 << 20


def signature(text: Column | str, samples: int = SAMPLES, seed: int = 0) -> Column:
    """Compute a weighted MinHash signature with one int per sample. Null text or text with no words yields zeros."""
    signature_fn = partial(_compute_signatures, samples=samples, seed=seed)
    return sliced_udf(lambda: signature_fn, "array<int>", _SLICE_BYTES)(
        null_to_empty(text)
    )


def with_signatures(
    docs: DataFrame, samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Add a ``signature`` column computed from ``text``. Identical texts have identical signatures."""
    return docs.withColumn("signature", signature("text", samples, seed))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two signatures. The standard error is at most 0.5 / sqrt(samples)."""
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def as_hex(samples: Column | str) -> Column:
    """Encode a signature as a lowercase hex string with eight digits per sample."""
    digits = F.transform(
        samples, lambda sample: F.lpad(F.hex(sample.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _compute_signatures(texts: pa.Array, samples: int, seed: int) -> pa.ListArray:
    words = split_words(pc.utf8_lower(texts))
    n_terms = max(len(words.vocabulary), 1)
    doc_terms, counts = np.unique(
        words.rows * n_terms + words.codes, return_counts=True
    )
    nonempty_rows, starts = np.unique(doc_terms // n_terms, return_index=True)
    weighted_terms, inverse_idx = np.unique(
        counts * n_terms + doc_terms % n_terms, return_inverse=True
    )
    term_hashes = hash_strings(words.vocabulary)[weighted_terms % n_terms]
    log_weights = np.log(weighted_terms // n_terms).astype(np.float32)

    signatures = np.zeros((len(texts), samples), np.uint32)
    for i, salts in enumerate(
        np.random.SeedSequence(seed)
        .generate_state(3 * samples, np.uint64)
        .reshape(-1, 3)
    ):
        hash_keys = _weighted_hash_keys(term_hashes, log_weights, salts)
        signatures[nonempty_rows, i] = np.minimum.reduceat(
            hash_keys[inverse_idx], starts
        ).astype(np.uint32)
    return as_lists(signatures.view(np.int32).ravel(), np.full(len(texts), samples))


def _weighted_hash_keys(
    term_hashes: np.ndarray, log_weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Compute each weighted term's 64-bit key for one sample. The minimum key determines a text's sample.

    The high 32 bits hold Ioffe's cost, whose bit pattern sorts in numeric order. The low 32 bits hold a hash of
    the sample itself: the term and its quantized log weight.
    """
    *random_bits, base_hash = (
        half
        for salt in salts
        for half in splitmix64_finalize(term_hashes ^ salt)
        .view(np.uint32)
        .reshape(-1, 2)
        .T
    )
    uniform = [
        ((bits >> 9).astype(np.float32) + 0.5) / (1 << 23) for bits in random_bits
    ]
    # Ioffe's r and c are Gamma(2, 1) variables, each drawn as the sum of two exponential variables.
    gamma_r = -np.log(uniform[0] * uniform[1])
    gamma_c = -np.log(uniform[2] * uniform[3])
    quantized = np.floor(log_weights / gamma_r + uniform[4])
    cost = gamma_c * np.exp(-gamma_r * (quantized - uniform[4] + 1))
    sample_hash = base_hash + quantized.astype(np.uint32) * np.uint32(0x9E3779B1)
    return cost.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample_hash
