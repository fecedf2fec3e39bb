"""Per-line features for the quality model: shape, adjacent lines' shapes and hashed words."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagflow.llm.text_batches import iter_slices_by_size

NUM_WORD_BUCKETS = 2**14
_MAX_BATCH_BYTES = 2 * 2**20

# One feature per pattern: the fraction of the line's words that match it.
_WORD_SHAPE_PATTERNS = (
    r"^\p{Ll}+$",
    r"^\p{Lu}\p{Ll}",
    r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    r"\p{N}",
    r"^[^\p{L}\p{N}]+$",
    r"[,;:]$",
    r"\.$",
    r"[!?]",
    r"[^\p{L}\p{N}\p{M}.,;:!?'\"()-]",
    r"[^\p{L}\p{N}\p{M}]{2}$",
    r"^.{1,3}$",
    r".{16}",
)
# One binary feature per pattern: whether the line matches it.
_LINE_SHAPE_PATTERNS = (r"^\s*\p{Lu}", r"[.?!][\"')]?\s*$")
_NUM_COUNT_FEATURES = 6

NUM_BASE_FEATURES = (
    len(_WORD_SHAPE_PATTERNS) + len(_LINE_SHAPE_PATTERNS) + _NUM_COUNT_FEATURES
)
NUM_FEATURES = 3 * NUM_BASE_FEATURES


@dataclass(frozen=True)
class Lines:
    """Features of the non-blank lines in a batch of texts, in order."""

    per_text: np.ndarray
    """The number of non-blank lines in each text."""
    numbers: np.ndarray
    """Each line's zero-based index in its text, counting blank lines."""
    chars: np.ndarray
    shapes: np.ndarray
    """One row per line of ``NUM_BASE_FEATURES`` values between 0 and about 1."""
    word_counts: np.ndarray
    word_buckets: np.ndarray
    """The hash bucket of each lowercased word, flattened across all lines."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract features in chunks, since extraction uses many times the memory of the input."""
        chunks = [
            vars(cls._of(texts[chunk_slice]))
            for chunk_slice in iter_slices_by_size(texts, _MAX_BATCH_BYTES)
        ]
        return cls(
            **{
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
        )

    @classmethod
    def _of(cls, texts: pa.Array) -> "Lines":
        split_texts = pc.split_pattern(texts, "\n")
        text_indices = pc.list_parent_indices(split_texts).to_numpy()
        line_nos = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        trimmed = pc.utf8_trim_whitespace(split_texts.flatten())
        char_counts = pc.utf8_length(trimmed).to_numpy()
        non_blank = char_counts > 0
        lines = trimmed.filter(non_blank)
        text_indices = text_indices[non_blank]

        words = pc.utf8_split_whitespace(lines)
        word_counts = pc.list_value_length(words).to_numpy()
        encoded = words.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocabulary = encoded.dictionary
        lowercased = (
            pc.utf8_lower(vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        buckets = (
            np.fromiter(map(zlib.crc32, lowercased), np.uint32, len(lowercased))
            % NUM_WORD_BUCKETS
        )
        line_indices = np.repeat(np.arange(len(lines)), word_counts)
        line_offsets = np.cumsum(word_counts) - word_counts

        def fraction_per_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, line_offsets, dtype=np.int32) / word_counts

        word_keys = line_indices * len(vocabulary) + word_ids
        line_keys = (
            text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
        )
        _, inverse_indices, line_counts = np.unique(
            line_keys, return_inverse=True, return_counts=True
        )
        shapes = [
            *(
                fraction_per_line(_regex_match_mask(vocabulary, pattern)[word_ids])
                for pattern in _WORD_SHAPE_PATTERNS
            ),
            *(_regex_match_mask(lines, pattern) for pattern in _LINE_SHAPE_PATTERNS),
            fraction_per_line(np.diff(word_keys, prepend=-1) == 0),
            fraction_per_line(np.diff(np.sort(word_keys), prepend=-1) == 0),
            line_counts[inverse_indices] > 1,
            np.log(word_counts) / 5,
            np.log(char_counts[non_blank] / word_counts) / 3,
            np.ones(len(lines)),
        ]
        return cls(
            per_text=np.bincount(text_indices, minlength=len(texts)),
            numbers=line_nos[non_blank],
            chars=char_counts[non_blank],
            shapes=np.column_stack(shapes),
            word_counts=word_counts,
            word_buckets=buckets.astype(np.uint16)[word_ids],
        )

    def with_neighbours(self, sequence_lengths: np.ndarray) -> np.ndarray:
        """Stack the current, previous and next line's shapes, zero-padded at sequence boundaries."""
        sequence_ids = np.repeat(np.arange(len(sequence_lengths)), sequence_lengths)
        same_sequence = (sequence_ids[:-1] == sequence_ids[1:])[:, None]
        previous = np.zeros_like(self.shapes)
        following = np.zeros_like(self.shapes)
        previous[1:], following[:-1] = (
            self.shapes[:-1] * same_sequence,
            self.shapes[1:] * same_sequence,
        )
        return np.hstack([self.shapes, previous, following])

    def word_scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each line's summed word weights, divided by the square root of its word count."""
        line_offsets = np.cumsum(self.word_counts) - self.word_counts
        return np.add.reduceat(weights[self.word_buckets], line_offsets) / np.sqrt(
            self.word_counts
        )

    def word_gradient(self, line_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to :meth:`word_scores` to the word weights."""
        word_gradients = np.repeat(
            line_gradients / np.sqrt(self.word_counts), self.word_counts
        )
        return np.bincount(self.word_buckets, word_gradients, NUM_WORD_BUCKETS)


def _regex_match_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)
