"""Encoding whole texts with a Hugging Face tokenizer, each distinct word once per worker."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

from ledgerlake.llm.scratch import slices

#: Parts of texts that a worker remembers, and bytes of text whose parts it looks up together.
REMEMBERED, TOGETHER = 1_200_000, 8_000_000
#: Set before every part of a text; a text that holds it is encoded whole.
CUT = "\x01"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: Unicode white space, and what byte-level and word-end tokenizers treat on its own: an ending after an
#: apostrophe, letters, digits, or signs.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SIGNS = rf"[^{BLANK}\p{{L}}\p{{N}}\x01]+"
ENDING = "'(?:s|t|re|ve|m|ll|d)"


def whole_texts(strings: list[str]) -> str:
    """A pattern for texts that hold one of ``strings`` and are encoded without being cut first."""
    return "|".join(re.escape(string) for string in strings)


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, adding no special tokens.

    A special token's own string in a text gives that token. Texts are cut where the tokenizer cuts them before it looks for tokens. Parts not met lately go to
    the tokenizer together, set apart by a mark that is one token; a text's ids are those of its parts.
    """

    remembered = REMEMBERED

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.size = self.library.get_vocab_size()
        self.keeps_blanks = bool(self._ids("\x0b").size)
        # In lower case the dotted letter gains a sign, which could join the next part.
        self.whole = whole_texts([CUT, "İ", *(token.content for token in self.library.get_added_tokens_decoder().values())])
        self.mark = "\x0b" if self.keeps_blanks else "\x0b\x01\x0b"
        (self.mark_id,) = self._ids(self.mark)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str):
        import numpy as np

        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, parts: list[str]) -> None:
        import numpy as np

        self.known.update((part, self._ids(part).tobytes()) for part in parts if not part or part.isspace())
        words = [part for part in parts if part and not part.isspace()]
        if words:
            ids = self._ids(self.mark + self.mark.join(words))
            marks = 4 * np.append(np.flatnonzero(ids == self.mark_id), len(ids))
            data = ids.tobytes()
            self.known.update((w, data[a + 4 : b]) for w, a, b in zip(words, marks[:-1].tolist(), marks[1:].tolist(), strict=True))

    def _cut(self, texts):
        """The texts with a mark before every part."""
        import pyarrow as pa
        import pyarrow.compute as pc

        if self.keeps_blanks:
            # The last of several blanks goes with what follows them.
            texts = pc.replace_substring_regex(texts, rf"([{BLANK}]+)([{BLANK}][^{BLANK}])", rf"\1{CUT}\2")
            part = rf"{ENDING}| ?\p{{L}}+| ?\p{{N}}+| ?{SIGNS}|[{BLANK}]+"
        else:
            texts = pc.ascii_lower(pa.array([normalize("NFC", text) for text in texts.to_pylist()], pa.string()))
            part = rf"[{BLANK}]*(?:{ENDING}|\p{{L}}+|\p{{N}}+|{SIGNS})"
        return pc.replace_substring_regex(texts, part, rf"{CUT}\0")

    def encode(self, batch) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of every ``text`` of an Arrow batch; null is empty."""
        for own in slices(batch, most_bytes=TOGETHER):
            yield from self._encode(own["text"].fill_null(""))

    def _encode(self, texts) -> Iterator[bytes]:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        whole = pc.match_substring_regex(texts, self.whole).to_pylist()
        parts = pc.split_pattern(self._cut(texts), CUT)
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary if self.keeps_blanks else pc.ascii_ltrim_whitespace(coded.dictionary)
        distinct = distinct.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remembered:
            self.known.clear()
        self._learn(list({part for part in distinct if part not in self.known}))
        ids = pa.array([self.known[part] for part in distinct], pa.large_binary()).take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[parts.offsets.to_numpy() - parts.offsets[0].as_py()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for i, odd in enumerate(whole):
            yield self._ids(texts[i].as_py()).tobytes() if odd else data[places[i] : places[i + 1]].tobytes()


@cache
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return TextEncoder(path)
