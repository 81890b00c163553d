"""Encode texts as token IDs with a Hugging Face tokenizer file, caching the IDs of each word."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchledger.llm.ragged import Ragged

# Each worker's word cache stops growing once it reaches this size.
CACHE_BYTES = 32 * 2**20

# Used to check that per-word and whole-text encoding produce the same IDs.
_PROBE_TEXT = (
    "It's one of the tests, e.g. U.S.A... 1,234.5  spaces \n\n naïve café 世界 (end). "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encode texts with the tokenizer at `path`, without added tokens, padding or truncation.

    Most tokenizers never merge across a word start or a full stop, so texts are split there and
    cached word IDs are reused. Other tokenizers fall back to whole-text encoding. Special token
    strings in a text are encoded as special tokens unless `special_tokens` is false.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special_tokens = special_tokens
        self.dtype = (
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._words = self._ids = pa.array([], pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._tokenizer.pre_tokenizer is not None and np.array_equal(
            self._encode_by_word(probe).values, self._encode_whole(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text as `dtype` values. `texts` must not contain nulls."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = not self._special_tokens
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), self.dtype)
        return Ragged.of_sizes(flat_ids, np.fromiter(map(len, ids), np.int64))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        raw = Ragged.from_bytes(texts)
        boundaries = _find_word_boundaries(raw)
        words = Ragged(raw.values, boundaries).to_bytes().dictionary_encode()
        ids = Ragged.from_bytes(
            self._look_up(words.dictionary).take(words.indices), self.dtype
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(boundaries, raw.offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_positions >= 0)
        cache_misses = np.delete(np.arange(len(words)), input_positions[cache_hits])
        new_words = words.take(cache_misses)
        new_ids = self._encode_whole(new_words).to_bytes()
        word_ids = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return word_ids.take(
            np.argsort(np.concatenate([input_positions[cache_hits], cache_misses]))
        )


def append_eos_id(ids: Ragged, eos_id: int) -> Ragged:
    """Append the end-of-sequence ID to each text's token IDs."""
    return Ragged.of_sizes(
        np.insert(ids.values, ids.offsets[1:], eos_id), ids.sizes + 1
    )


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Split before a space next to visible ASCII, and between a letter and a full stop or comma."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_visible = (data > 32) & (data < 127)
    is_space = data == 32
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (is_space[1:] & is_visible[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    return np.flatnonzero(is_boundary)
