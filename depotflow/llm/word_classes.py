"""Word-shape classes for categorizing out-of-vocabulary terms."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word separators: all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_CHARS = f"[^{_SEPARATORS}]*"


class WordClass(NamedTuple):
    """A ``label`` for all words that fully match an RE2 ``pattern``."""

    label: str
    pattern: str

    @property
    def term(self) -> int:
        """The term hash used to count this class alongside ordinary words."""
        return int.from_bytes(
            xxhash.xxh64_digest(f"class {self.pattern}".encode()), signed=True
        )


# A word is assigned to the first matching class, so the most specific comes first.
SHAPE_CLASSES = (
    WordClass("[NUMBER]", "[0-9]+"),
    WordClass("[CODE]", f"{_WORD_CHARS}[0-9]{_WORD_CHARS}"),
    WordClass("[NAME]", rf"\p{{Lu}}{_WORD_CHARS}"),
)


def detect_classes(texts: pa.Array, classes: Sequence[WordClass]) -> np.ndarray:
    """Return a boolean matrix of the word classes present in each text. Null texts match none."""
    matches = np.zeros((len(texts), len(classes)), bool)
    for index, word_class in enumerate(classes):
        word_pattern = (
            f"(?:^|[{_SEPARATORS}])(?:{word_class.pattern})(?:[{_SEPARATORS}]|$)"
        )
        matches[
            pc.indices_nonzero(pc.match_substring_regex(texts, word_pattern)), index
        ] = True
    return matches


def label_words(words: Sequence[str], classes: Sequence[WordClass]) -> dict[str, str]:
    """Map each word to the label of its first matching class, omitting unmatched words."""
    matches = detect_classes(pa.array(words, pa.string()), classes)
    return {
        word: classes[mask.argmax()].label
        for word, mask in zip(words, matches)
        if mask.any()
    }
