"""Document-level text quality features for any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from webindex.llm.batches import (
    TokenizedTexts,
    offsets_to_segment_ids,
    row_hashes,
    run_offsets,
    split_words,
    sliding_windows,
)

# Word categories, each defined by a regex that matches part of the word.
WORD_PATTERNS = {
    "with_letter": r"\pL",
    "with_digit": r"\pN",
    "with_symbol": r"[#*$%&|<>{}\[\]\\^~=@_]",
    "capitalised": r"^\p{Lu}",
    "in_capitals": r"\p{Lu}{2}",
    "ending_sentence": r"[.?。]$",
    "ending_clause": r"[,;:]$",
    "exclaiming": "!",
    "garbled": r"[\x{FFFD}\p{Cc}]",
}
NGRAM_SIZES = (2, 4, 8)

FEATURE_NAMES = (
    "words",
    "word_length",
    "word_length_spread",
    "white_space_per_word",
    "distinct_words",
    "commonest_word",
    "word_entropy",
    "short_word_reuse",
    *WORD_PATTERNS,
    *(f"repeated_{width}_grams" for width in NGRAM_SIZES),
    "lines",
    "words_per_line",
    "repeated_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURE_NAMES` values per text.

    Texts must be non-null. Ratios with a zero denominator are zero.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    word_text_ids = offsets_to_segment_ids(words.bounds)
    pairs = np.sort(word_text_ids << 32 | words.entries)
    offsets = run_offsets(pairs)
    text_ids = pairs[offsets[:-1]] >> 32
    vocab_ids = pairs[offsets[:-1]] & 0xFFFFFFFF
    term_counts = np.diff(offsets)

    def average_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(word_counts, 1)

    lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(float)[vocab_ids]
    mean_length = average_per_word(term_counts * lengths)
    top_word_ratio = np.zeros(len(texts))
    np.maximum.at(top_word_ratio, text_ids, term_counts / word_counts[text_ids])
    pattern_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_PATTERNS.values()
    ]
    line_counts, distinct_line_counts = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T
    features = [
        word_counts,
        mean_length,
        np.sqrt(average_per_word(term_counts * (lengths - mean_length[text_ids]) ** 2)),
        pc.utf8_length(texts).to_numpy() / np.maximum(word_counts, 1) - mean_length,
        average_per_word(np.ones(len(term_counts))),
        top_word_ratio,
        average_per_word(term_counts * np.log2(word_counts[text_ids] / term_counts))
        / np.log2(np.maximum(word_counts, 2)),
        average_per_word((term_counts - 1) * (lengths <= 3)),
        *(
            average_per_word(
                term_counts * mask.to_numpy(zero_copy_only=False)[vocab_ids]
            )
            for mask in pattern_masks
        ),
        *_duplicate_ngram_ratios(words, word_text_ids),
        line_counts,
        word_counts / np.maximum(line_counts, 1),
        (line_counts - distinct_line_counts) / np.maximum(line_counts, 1),
    ]
    return np.column_stack(features)


def _duplicate_ngram_ratios(
    words: TokenizedTexts, word_text_ids: np.ndarray
) -> list[np.ndarray]:
    """For each n-gram size, return the fraction of each text's word n-grams that are duplicates."""
    codes = words.codes()
    word_counts = np.diff(words.bounds)
    ratios = []
    for width in NGRAM_SIZES:
        hashes = row_hashes(sliding_windows(codes, width))
        text_ids = word_text_ids[: len(hashes)]
        # Pack the text id into the high bits so that a single sort handles all texts.
        ngram_keys = np.sort(
            (text_ids << 40 | (hashes >> 24).view(np.int64))[
                text_ids == word_text_ids[width - 1 :]
            ]
        )
        duplicate_counts = np.bincount(
            ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40,
            minlength=len(word_counts),
        )
        ratios.append(duplicate_counts / np.maximum(word_counts - width + 1, 1))
    return ratios


def _count_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return len(lines), len(set(lines))
