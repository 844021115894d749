"""Words of a text and their hashes, and rolling hashes over runs of words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, unchanged; none for a null text."""
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), BLANKS, -1), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """64-bit hashes of ``words(text)``."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread unsigned 64-bit hashes of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the run's first word.

    Hashes of runs twice as long come from two neighbours, so the work grows with the logarithm of
    ``length``.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    power, size, left = hashes.view(np.uint64), 1, length
    result, covered = None, 0
    while left:
        if left & 1:
            if result is None:
                result = power
            else:
                n = len(hashes) - covered - size + 1
                result = mixed(result[:n]) * np.uint64(3) + power[covered : covered + n]
            covered += size
        left >>= 1
        if left:
            power = mixed(power[:-size]) * np.uint64(3) + power[size:]
            size *= 2
    return mixed(result)
