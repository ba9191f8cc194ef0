"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), as column expressions.

Standard MinHash treats a text as a set. Order MinHash tags each k-mer with its occurrence number, selects the first
few under a random permutation, and hashes them in text order. Two texts match on such a tuple only if they share its
k-mers, their counts and their order, so the match rate tracks edit distance.

Fingerprints are computed per row in O(n log n) time for n words, without shuffles or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm.columns import count_below, evaluate_once
from habitlens.llm.corpus import select_id_and_text

# Match a word, or a single character in scripts written without spaces (kana and CJK ideographs).
_TOKEN_PATTERN = r"[^\s\x{3040}-\x{9FFF}]+|\S"

_HEX_DIGITS = 8
_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``n_tuples`` hashes, each covering ``tuple_size`` k-mers of ``k`` words."""

    k: int = 2
    tuple_size: int = 2
    n_tuples: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_tuples) < 1:
            raise ValueError(f"{self} needs positive sizes.")

    def fingerprint(self, text: Column) -> Column:
        """Return the hex signature. Text that is null, empty or shorter than ``k`` words counts as one k-mer."""
        words = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0
        )
        return evaluate_once(evaluate_once(words, self._kmers), self._signature)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return a similarity from 0 to 1: the fraction of matching tuples, rescaled to a single k-mer.

        When shared k-mers appear in the same order, this estimates the weighted Jaccard similarity of the texts'
        k-mers. Reordering lowers the score.
        """
        starts = F.sequence(
            F.lit(1), F.lit(_HEX_DIGITS * self.n_tuples), F.lit(_HEX_DIGITS)
        )

        def match_fraction(pair: Column) -> Column:
            matches = F.filter(
                starts,
                lambda pos: _hex_hash_at(pair["left"], pos)
                == _hex_hash_at(pair["right"], pos),
            )
            return F.size(matches) / self.n_tuples

        signatures = F.struct(
            left.cast("binary").alias("left"), right.cast("binary").alias("right")
        )
        return F.pow(evaluate_once(signatures, match_fraction), 1 / self.tuple_size)

    def _kmers(self, words: Column) -> Column:
        """Hash each k-mer and pack the hash with its position."""
        positions = F.sequence(F.lit(0), F.greatest(F.size(words) - self.k, F.lit(0)))
        return F.transform(
            positions,
            lambda pos: _pack_hash_and_position(
                F.hash(*(F.get(words, pos + i) for i in range(self.k))), pos
            ),
        )

    def _signature(self, kmers: Column) -> Column:
        hash_ring = F.sort_array(evaluate_once(F.sort_array(kmers), self._numbered))
        return evaluate_once(
            hash_ring, lambda ring: F.array_join(self._tuples(ring, kmers), "")
        )

    def _numbered(self, sorted_kmers: Column) -> Column:
        """Rehash each k-mer with its occurrence number. The sorted input has repeats adjacent and in text order."""

        def rehash(item: Column, index: Column) -> Column:
            is_repeat = _unpack_hash(F.get(sorted_kmers, index - 1)) == _unpack_hash(
                item
            )
            occurrence = F.when(
                is_repeat,
                index
                - count_below(
                    sorted_kmers, _pack_hash_and_position(_unpack_hash(item), F.lit(0))
                ),
            ).otherwise(0)
            return _pack_hash_and_position(
                F.hash(F.lit(self.seed), _unpack_hash(item), occurrence),
                _unpack_position(item),
            )

        return F.transform(sorted_kmers, rehash)

    def _tuples(self, ring: Column, kmers: Column) -> Column:
        """Compute the tuple hashes, deriving each random permutation from a different offset on the hash ring.

        All permutations share a single sort, and each minimum is found by binary search.
        """

        def hash_tuple(start_index: Column) -> Column:
            selected_kmers = (
                F.get(ring, (start_index + i) % F.size(ring))
                for i in range(self.tuple_size)
            )
            sorted_positions = F.sort_array(
                F.array(*map(_unpack_position, selected_kmers))
            )
            digest = F.xxhash64(
                F.transform(
                    sorted_positions, lambda pos: _unpack_hash(F.get(kmers, pos))
                )
            )
            return F.lower(
                F.lpad(F.hex(F.shiftrightunsigned(digest, 32)), _HEX_DIGITS, "0")
            )

        spacing = F.lit((1 << 32) // self.n_tuples).cast("long")
        tuple_indices = F.sequence(F.lit(0), F.lit(self.n_tuples - 1))
        start_indices = F.transform(
            tuple_indices,
            lambda index: count_below(ring, F.shiftleft(index * spacing, 32)),
        )
        return F.transform(start_indices, hash_tuple)


def _pack_hash_and_position(hash32: Column, position: Column) -> Column:
    return F.shiftleft(hash32.cast("long"), 32).bitwiseOR(position.cast("long"))


def _unpack_hash(item: Column) -> Column:
    return F.shiftright(item, 32)


def _unpack_position(item: Column) -> Column:
    return item.bitwiseAND(_POSITION_MASK).cast("int")


def _hex_hash_at(signature: Column, start: Column) -> Column:
    return F.substring(signature, start, F.lit(_HEX_DIGITS))


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, regardless of id. Identical texts share a fingerprint."""
    return select_id_and_text(docs).select(
        "doc_id", hasher.fingerprint(F.col("text")).alias("fingerprint")
    )
