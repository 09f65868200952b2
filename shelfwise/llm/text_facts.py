"""Statistics of one text, each computed when first asked for."""

from __future__ import annotations

from functools import cached_property

import numpy as np

#: Characters that prose uses rarely and mark-up, tables and noise use often.
SYMBOLS = "#*$%&|<>"
#: White space that separates words.
BREAKS = " \t\n\v\f\r"


class TextFacts:
    """Counts over one whole text; words are runs of characters other than ASCII white space."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The words in UTF-8: only there does splitting stop at ASCII white space."""
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, BREAKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BREAKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_chars(self) -> int:
        """Code points in lines equal to an earlier line."""
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def _numbered(self) -> tuple[list[str], np.ndarray]:
        """The distinct words, and each word of the text as its place among them."""
        places: dict[bytes, int] = {}
        numbers = [places.setdefault(word, len(places)) for word in self.words]
        return [w.decode("utf-8", "replace") for w in places], np.array(numbers, np.int64)

    def _count(self, test) -> int:
        distinct, numbers = self._numbered
        if not distinct:
            return 0
        return int(np.fromiter(map(test, distinct), np.bool_, len(distinct))[numbers].sum())

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more in the text."""
        distinct, numbers = self._numbered
        if len(numbers) < 4:
            return 0
        pairs = numbers[:-1] * len(distinct) + numbers[1:]
        if len(distinct) > 2_000_000:  # three such numbers do not fit 64 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(distinct) + numbers[2:]
        ordered = np.sort(windows)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            return 0
        place = np.minimum(np.searchsorted(repeated, windows), len(repeated) - 1)
        starts = repeated[place] == windows
        covered = np.zeros(len(numbers), np.bool_)
        for shift in range(3):
            covered[shift: shift + len(starts)] |= starts
        return int(covered.sum())

    @cached_property
    def n_letter_words(self) -> int:
        """Words with a letter."""
        return self._count(lambda w: w.isalpha() or any(map(str.isalpha, w)))

    @cached_property
    def n_upper_words(self) -> int:
        """Words of two or more characters in capitals."""
        return self._count(lambda w: len(w) > 1 and w.isupper())

    @cached_property
    def n_marked_words(self) -> int:
        """Words that end in the same mark twice or more."""
        return self._count(lambda w: len(w) > 2 and w[-1] == w[-2] and not w[-1].isalnum())
