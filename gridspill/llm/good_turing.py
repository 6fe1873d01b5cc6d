"""Good-Turing discounting of n-gram counts, using Katz's formulation."""

import numpy as np

# Counts above this threshold are considered reliable and are discounted only by RESERVED_MASS.
MAX_DISCOUNTED_COUNT = 5

# Fraction discounted even from reliable counts, so that a context followed only by frequent words can still back off.
RESERVED_MASS = 1e-4


def frequency_spectrum(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams that occur 0, 1, ... ``MAX_DISCOUNTED_COUNT + 1`` times."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1], minlength=MAX_DISCOUNTED_COUNT + 2
    )


def discount_ratios(spectrum: np.ndarray) -> np.ndarray:
    """Return the fraction retained after discounting, indexed by count. The last entry applies to all higher counts.

    Falls back to an absolute discount of 0.5 where the spectrum is too sparse or noisy for an estimate between 0 and 1.
    """
    low_counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * spectrum[-1] / spectrum[1]
        ratios = (
            (low_counts + 1)
            * spectrum[low_counts + 1]
            / (low_counts * spectrum[low_counts])
            - correction
        ) / (1 - correction)
    is_valid = (correction < 1) & (ratios > 0) & (ratios < 1 - RESERVED_MASS)
    return np.array(
        [1.0, *np.where(is_valid, ratios, 1 - 0.5 / low_counts), 1 - RESERVED_MASS]
    )


def apply_discounts(ratios: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts * ratios.take(counts, mode="clip")


def unseen_mass(ratios: np.ndarray, spectrum: np.ndarray, total: int) -> float:
    """Return the probability mass that discounting leaves for unseen n-grams, or 1.0 if ``total`` is zero."""
    low_counts = np.arange(len(spectrum))
    total_discount = spectrum @ apply_discounts(
        1 - ratios, low_counts
    ) + RESERVED_MASS * (total - spectrum @ low_counts)
    return float(total_discount / total) if total else 1.0
