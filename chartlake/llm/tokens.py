"""Tokenize texts into lowercase words without punctuation, and inspect each token's context."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.batches import from_utf8_buffers, to_utf8_buffers

# Word delimiters. Symbols that can substitute for a letter, such as * and @, are only trimmed.
_SEPARATORS = b",.;:?/\\|()[]{}<>=_-"
_SEPARATOR_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)
_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}".encode()
_TRIM_CHARS = string.punctuation + "“”„‘’‚«»‹›¡¿…–—"
_OPENS_QUOTE = "^(?:[\"'].*[\\pL\\pN]|[“„‘‚«‹])"
_CLOSES_QUOTE = "(?:[\"'”’»›]|.[“‘])[^\\pL\\pN]*$"

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = (
    "called calling calls insult phrase quote quoted said saying says slur term word words wrote "
    "begriff beleidigung nannte sagte schrieb wort zitat zitierte "
    "cité citation dit écrit insulte mot terme traité "
    "cita citó dijo escribió insulto llamó palabra término"
).split()
ADDRESSING_WORDS = (
    "u ur you your yours yourself dein deine dich dir du euch ta toi ton tu vous eres ti usted"
).split()


class Tokens:
    """A tokenized text batch. Token `i` is `words[numbers[i]]` and belongs to text `owners[i]`."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_utf8_buffers(texts)
        data = _SEPARATOR_TO_SPACE[
            np.frombuffer(data.tobytes().replace(_NO_BREAK_SPACE, b"  "), np.uint8)
        ]
        apostrophes = np.flatnonzero(data[1:-1] == ord("'")) + 1
        apostrophes = apostrophes[
            ~np.isin(apostrophes, offsets) & ~np.isin(apostrophes + 1, offsets)
        ]
        data[
            apostrophes[(data[apostrophes - 1] > 64) & (data[apostrophes + 1] > 64)]
        ] = ord(" ")

        token_lists = pc.ascii_split_whitespace(from_utf8_buffers(data, offsets))
        is_word = pc.binary_length(token_lists.flatten()).to_numpy() > 0
        encoded = token_lists.flatten().dictionary_encode()
        self.count = len(texts)
        self.owners = token_lists.value_parent_indices().to_numpy()[is_word]
        self.numbers = encoded.indices.to_numpy()[is_word]
        self._as_written = encoded.dictionary
        self.words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _TRIM_CHARS))

    def context(
        self, token_idx: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return quoted, reported and addressed flags per token, using `radius` words each side."""
        offsets = np.arange(-radius, radius + 1)
        window = (token_idx[:, None] + offsets).clip(0, len(self.owners) - 1)
        in_bounds = (window - token_idx[:, None] == offsets) & (
            self.owners[window] == self.owners[token_idx, None]
        )
        word_ids, inverse_idx = np.unique(self.numbers[window], return_inverse=True)
        raw_words = self._as_written.take(word_ids)
        words = self.words.take(word_ids)

        def to_window_mask(flags: pa.Array) -> np.ndarray:
            return (
                flags.to_numpy(zero_copy_only=False)[inverse_idx].reshape(window.shape)
                & in_bounds
            )

        def find_last_position(flags: np.ndarray) -> np.ndarray:
            return (flags * (offsets + radius + 1)).max(axis=1)

        opens_quote = to_window_mask(pc.match_substring_regex(raw_words, _OPENS_QUOTE))
        closes_quote = to_window_mask(
            pc.match_substring_regex(raw_words, _CLOSES_QUOTE)
        )
        has_open_quote = find_last_position(
            opens_quote & (offsets <= 0)
        ) > find_last_position(closes_quote & (offsets < 0))
        is_reported, is_addressed = (
            to_window_mask(pc.is_in(words, pa.array(cues))).any(axis=1)
            for cues in (REPORTING_WORDS, ADDRESSING_WORDS)
        )
        return (
            has_open_quote & (closes_quote & (offsets >= 0)).any(axis=1),
            is_reported,
            is_addressed,
        )
