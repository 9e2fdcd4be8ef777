"""BM25 retrieval: corpus-wide statistics and a per-shard inverted index."""

from typing import NamedTuple

import numpy as np

from sessionscore.llm.buffers import (
    TERM_BITS,
    TermCounts,
    lengths_to_offsets,
    reduce_between,
)

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75

# Document frequencies are counted in 2 ** SLOT_BITS hash slots.
SLOT_BITS = 18

# A term is common in a shard if it occurs in more than this fraction of the documents.
_COMMON_SHARE = 1 / 16


def term_slots(terms: np.ndarray) -> np.ndarray:
    return terms >> (TERM_BITS - SLOT_BITS)


class Statistics(NamedTuple):
    """Corpus statistics shared by all shards: IDF per hash slot and mean document length."""

    idf: np.ndarray
    mean_words: float

    @staticmethod
    def of(frequencies: np.ndarray, n_docs: int, n_words: int) -> "Statistics":
        # Hash collisions can push a slot's frequency above the number of documents.
        doc_freqs = np.minimum(frequencies, n_docs)
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return Statistics(idf, max(n_words, 1) / max(n_docs, 1))


class ShardIndex:
    """Inverted index of impact scores for terms that occur in multiple documents of a shard.

    Rare terms are stored as posting lists. Common terms are stored as dense rows with one entry per
    document, which are much faster to sum.
    """

    def __init__(self, terms: TermCounts, statistics: Statistics):
        self.size = len(terms.offsets) - 1
        doc_lengths = reduce_between(np.add, terms.counts, terms.offsets)
        length_norm = K1 * (1 - B + B * doc_lengths / statistics.mean_words)
        saturated_tf = (
            terms.counts * (K1 + 1) / (terms.counts + length_norm[terms.owners])
        )
        impacts = statistics.idf[term_slots(terms.terms)] * saturated_tf

        order = np.argsort(terms.terms)
        doc_freqs = np.diff(
            np.flatnonzero(np.diff(terms.terms[order], prepend=-1, append=-1))
        )
        is_common = doc_freqs > max(self.size * _COMMON_SHARE, 1)
        is_rare = ~is_common & (doc_freqs > 1)

        def select_entries(term_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return the selected entries in term order, and every entry's term index or -1."""
            selected = order[np.repeat(term_mask, doc_freqs)]
            term_indices = np.full(len(order), -1)
            term_indices[selected] = np.repeat(
                np.arange(term_mask.sum()), doc_freqs[term_mask]
            )
            return selected, term_indices

        rare, self._list_of_entry = select_entries(is_rare)
        self._documents = terms.owners[rare]
        self._impacts = impacts[rare]
        self._list_offsets = lengths_to_offsets(doc_freqs[is_rare])
        common, self._row_of_entry = select_entries(is_common)
        self._rows = np.zeros((is_common.sum(), self.size), np.float32)
        self._rows[self._row_of_entry[common], terms.owners[common]] = impacts[common]
        self._entry_offsets = terms.offsets

    def scores(self, seed: int) -> np.ndarray:
        """Return every other document's BM25 score, using the seed's terms as the query."""
        seed_entries = slice(self._entry_offsets[seed], self._entry_offsets[seed + 1])
        row_ids = self._row_of_entry[seed_entries]
        list_ids = self._list_of_entry[seed_entries]
        row_ids = row_ids[row_ids >= 0]
        list_ids = list_ids[list_ids >= 0]
        ends = self._list_offsets[list_ids + 1]
        lengths = ends - self._list_offsets[list_ids]
        postings = np.repeat(ends - lengths.cumsum(), lengths) + np.arange(
            lengths.sum()
        )
        rare_scores = np.bincount(
            self._documents[postings], self._impacts[postings], self.size
        )
        return rare_scores + self._rows.take(row_ids, axis=0).sum(axis=0)
