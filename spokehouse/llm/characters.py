"""Unicode character classes derived from Arrow, whose Unicode tables match those of the tokenizers library."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters with the Unicode White_Space property, as the body of a regex character class.
WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_NUM_CODE_POINTS = 0x110000
_SURROGATES = slice(0xD800, 0xE000)


def _code_point_ranges(predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    code_points = np.arange(_NUM_CODE_POINTS, dtype="<u4")
    code_points[_SURROGATES] = 0
    mask = predicate(pa.array(code_points.view("<U1"))).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def letters() -> np.ndarray:
    """Return the half-open code point ranges of Unicode category L (letters)."""
    return _code_point_ranges(pc.utf8_is_alpha)


def numeral_ranges() -> np.ndarray:
    """Return the half-open code point ranges of Unicode category N (numbers)."""
    return _code_point_ranges(pc.utf8_is_numeric)


def to_character_class(ranges: np.ndarray) -> str:
    """Format code point ranges as the body of a regex character class."""
    return "".join(f"\\U{start:08x}-\\U{end - 1:08x}" for start, end in ranges)


def to_lookup_table(ranges: np.ndarray) -> np.ndarray:
    """Return a boolean array, indexed by code point, that is true within the given ranges."""
    lengths = np.diff(ranges.ravel(), prepend=0, append=_NUM_CODE_POINTS)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
