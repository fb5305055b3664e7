"""Compact text fingerprints using one-permutation MinHash, implemented with built-in expressions only.

Every shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash (Li,
Owen and Zhang, "One Permutation Hashing", 2012). An empty bin probes the others in a bin-specific
order, the same for all texts, and copies the first non-empty one (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low bits of each bin are
kept (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_PACKED_BITS = 32
_HEX_DIGITS = _PACKED_BITS // 4
_PROBES = 6


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of `bins` * `bits` bits, both powers of two, over shingles of `shingle_words` words."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        packs_evenly = (
            _PACKED_BITS % self.bits == 0 and self.bins * self.bits % _PACKED_BITS == 0
        )
        if self.bins < 2 or self.bins.bit_count() != 1 or not packs_evenly:
            raise ValueError(
                f"bins and bits must be powers of two that fill words of {_PACKED_BITS} bits"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of `text` as a hexadecimal string.

        Words are split on ASCII whitespace. A text shorter than a shingle is treated as one shingle,
        so null, empty and blank texts all share one distinct fingerprint.
        """
        words = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""
        )
        hashes = _let(words, self._shingle_hashes)
        min_hashes = _let(F.sort_array(hashes), self._least_per_bin)
        return _let(_let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints.

        The estimate is corrected for chance collisions, since only a few bits of each bin are kept.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, _PACKED_BITS, self.bits))

        def count_mismatches(acc: Column, word_index: Column) -> Column:
            hex_words = (
                F.substring(side, word_index * _HEX_DIGITS + 1, F.lit(_HEX_DIGITS))
                for side in (left, right)
            )
            left_word, right_word = (
                F.conv(side, 16, 10).cast("bigint") for side in hex_words
            )

            def or_bin_bits(bits: Column) -> Column:
                return reduce(
                    lambda a, b: a.bitwiseOR(b),
                    (F.shiftright(bits, n) for n in range(self.bits)),
                )

            return acc + F.bit_count(
                _let(left_word.bitwiseXOR(right_word), or_bin_bits).bitwiseAND(
                    low_bit_mask
                )
            )

        word_indices = _index_sequence(self.bins * self.bits // _PACKED_BITS)
        similarity = 1 - F.aggregate(word_indices, F.lit(0), count_mismatches) / (
            self.bins * (1 - 0.5**self.bits)
        )
        return _let(similarity, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin(self, hash_value: Column) -> Column:
        return (
            F.shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _least_per_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            return ~F.equal_null(
                self._bin(hash_value), self._bin(F.get(sorted_hashes, index - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, min_hashes: Column) -> Column:
        """Return a hash for every bin, given the sorted minimum hashes of the non-empty bins."""

        def pad_empty_bins(hash_value: Column, index: Column) -> Column:
            gap = (
                self._bin(hash_value)
                - F.coalesce(self._bin(F.get(min_hashes, index - 1)), F.lit(-1))
                - 1
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("bigint"), gap), F.array(hash_value)
            )

        def fill_bin(by_bin: Column, bin_index: Column) -> Column:
            probes = (
                F.get(by_bin, self._bin(F.xxhash64(bin_index, F.lit(n))))
                for n in range(_PROBES)
            )
            # More probing would reach a random non-empty bin. If all probes miss, there are few, so sample one.
            sort_keys = F.transform(
                min_hashes, lambda h: F.xxhash64(self._bin(h), bin_index, F.lit(-1))
            )
            fallback_position = _let(
                sort_keys,
                lambda keys: F.array_position(keys, F.array_min(keys)).cast("int"),
            )
            return F.coalesce(
                F.get(by_bin, bin_index),
                *probes,
                F.element_at(min_hashes, fallback_position),
            )

        return _let(
            F.flatten(F.transform(min_hashes, pad_empty_bins)),
            lambda by_bin: F.transform(
                _index_sequence(self.bins),
                lambda bin_index: fill_bin(by_bin, bin_index),
            ),
        )

    def _packed(self, bin_hashes: Column) -> Column:
        bins_per_word = _PACKED_BITS // self.bits

        def encode_word(word_index: Column) -> Column:
            def append_bin(acc: Column, bin_index: Column) -> Column:
                # Rehash with the bin index so that bins densified from the same value collide independently.
                low_bits = F.xxhash64(
                    F.get(bin_hashes, bin_index), bin_index
                ).bitwiseAND((1 << self.bits) - 1)
                return F.shiftleft(acc, self.bits).bitwiseOR(low_bits)

            bin_indices = F.sequence(
                word_index * bins_per_word, (word_index + 1) * bins_per_word - 1
            )
            return F.lpad(
                F.hex(F.aggregate(bin_indices, F.lit(0).cast("bigint"), append_bin)),
                _HEX_DIGITS,
                "0",
            )

        return F.lower(
            F.array_join(
                F.transform(_index_sequence(self.bins // bins_per_word), encode_word),
                "",
            )
        )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))
