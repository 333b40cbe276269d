"""Turning blocks of texts into token ids with a ready-made tokenizer."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swapflow.llm.arrays import run_sums, split_words

REMEMBERED_WORDS = 2_000_000
_TEXTS_PER_CALL = 256


class Encoder:
    """Encodes with the tokenizer whose JSON is `definition`, adding no special tokens.

    `word_by_word` encodes each distinct word once and remembers it, which is many times faster. It
    gives the same ids only if the tokenizer splits at white space and drops it.
    """

    def __init__(self, definition: str, word_by_word: bool) -> None:
        # A task has one core, and each further thread would keep a heap of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_by_word = word_by_word
        self.words = pa.array([], pa.large_string())
        self.word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.word_by_word:
            encoded = self._encoded(texts)
            return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()
        words = split_words(texts)
        encoded = self._remembered(words.vocabulary.cast(pa.large_string())).take(
            words.codes
        )
        lengths = run_sums(encoded.value_lengths().to_numpy(), words.lengths, np.int64)
        return encoded.flatten().to_numpy(), lengths

    def _remembered(self, vocabulary: pa.Array) -> pa.Array:
        """The ids of distinct words. Only those that are not remembered are encoded."""
        wanted_as = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        places = np.full(len(vocabulary), -1)
        places[wanted_as[wanted_as >= 0]] = np.flatnonzero(wanted_as >= 0)
        new = vocabulary.filter(places < 0)
        places[places < 0] = len(self.words) + np.arange(len(new))
        word_ids = pa.concat_arrays([self.word_ids, self._encoded(new)])
        self.words = pa.concat_arrays([self.words, new])[:REMEMBERED_WORDS]
        self.word_ids = word_ids[:REMEMBERED_WORDS]
        pa.default_memory_pool().release_unused()
        return word_ids.take(places)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        plain = texts.to_numpy(zero_copy_only=False).tolist()
        calls = (
            plain[at : at + _TEXTS_PER_CALL]
            for at in range(0, len(plain), _TEXTS_PER_CALL)
        )
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(call, add_special_tokens=False)
            for call in calls
        )
        return pa.array([encoding.ids for encoding in encodings], self.word_ids.type)
