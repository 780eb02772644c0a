"""Token IDs of whole texts, by a tokenizer file of the ``tokenizers`` library.

For a tokenizer that drops white space, a text's IDs are those of its words in
turn. Pseudo-random or natural, texts repeat most of their words, so each worker
encodes a word once and looks it up afterwards. Punctuation after a word is looked
up apart, as the tokenizer never joins it to letters or digits, so that "end",
"End" and "end," are one entry.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from audiencekit.llm.words import one_array, split_words

#: A word that ends in a Latin letter or digit, and ASCII punctuation after it.
#: Words with "<|" may hold the name of a special token and stay whole.
STEM_AND_TAIL = r"^(?P<stem>.*[\p{Latin}0-9])(?P<tail>[!-/:-@\[-`{-~]*)$"
JOINED_WORDS = 500


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names. Every node
    needs the file at the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes batches of texts and remembers the words it has met."""

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids, self.ends = array("I"), array("q", [0, 0])

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        first = len(self.ends) - 1
        self.places.update(zip(words, range(first, first + len(words))))
        self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before. Words of letters alone are encoded many at
        a time and told apart by the tokens that end a word; if there is not
        exactly one of those for each word, they are encoded one by one."""
        single = [w for w in words if not w.isalpha()]
        letters = [w for w in words if w.isalpha()]
        parts = [letters[i : i + JOINED_WORDS] for i in range(0, len(letters), JOINED_WORDS)]
        for start in range(0, len(parts), 20):
            some = parts[start : start + 20]
            joined = self.tokenizer.encode_batch_fast([" ".join(p) for p in some], add_special_tokens=False)
            for part, encoded in zip(some, joined):
                ids = np.array(encoded.ids, np.uint32)
                ends = np.flatnonzero(self.ends_word[ids]) + 1
                if len(ends) == len(part) and ends[-1] == len(ids):
                    self._remember(part, ids, ends)
                else:
                    single += part
        for start in range(0, len(single), 10_000):
            part = single[start : start + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            ids = np.fromiter((i for word in found for i in word), np.uint32)
            self._remember(part, ids, np.cumsum([len(word) for word in found]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All IDs in a row, and where each text's begin (one more entry than texts)."""
        words = split_words(texts)
        split = pc.extract_regex(pc.ascii_lower(words.dictionary), STEM_AND_TAIL)
        whole = pc.or_(pc.is_null(split), pc.match_substring(words.dictionary, "<|"))
        stems = pc.if_else(whole, words.dictionary, pc.struct_field(split, "stem"))
        tails = pc.if_else(whole, "", pc.struct_field(split, "tail"))
        parts = one_array(pa.chunked_array([stems, tails])).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.places) > self.max_words:  # bounds memory; results don't depend on it
            self.forget()
        self._learn([w for w in distinct if w not in self.places])
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        # copies, since an exported buffer would keep the arrays from growing
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        place = place.reshape(2, -1).T[words.codes].ravel()  # each word's stem, then its tail
        first, lengths = ends[place], ends[place + 1] - ends[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(total[-1]) + np.repeat(first - total[:-1], lengths)
        return ids[source], total[2 * words.starts]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the ID ``end`` after each."""
    return np.insert(ids, starts[1:], end), starts + np.arange(len(starts))
