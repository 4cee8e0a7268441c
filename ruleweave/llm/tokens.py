"""Token ids of many texts at once, equal to encoding each text by its tokenizer.

Two public libraries do the work. ``tokenizers`` reads the vocabulary file and
encodes whatever is out of the ordinary. ``tiktoken`` merges several times
faster and gets the same vocabulary as ranks: it takes texts and words made of
ASCII and Western European letters, where both libraries split alike.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

LATIN = "À-ÖØ-öø-ÿ"
PLAIN = f"^[\t\n\r -~{LATIN}–—‘’“”…€«»°§©®·]*$"
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_WORDS = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"
#: Stands for the end of a word in ranks; such tokenizers drop white space, so words have none.
END = "\n"


def byte_of_character() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes with the vocabulary in ``path``, a JSON file of the ``tokenizers``
    library, without special tokens around a text, truncation or padding."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(content)
        self.word_end = described["model"].get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        byte = byte_of_character()
        self.token_bytes = [b""] * (1 + max([*described["model"]["vocab"].values(), *self.special.values()]))
        for token, number in described["model"]["vocab"].items():
            ends = bool(self.word_end) and token.endswith(self.word_end)
            if token not in self.special:
                self.token_bytes[number] = bytes(byte[c] for c in (token[: -len(self.word_end)] if ends else token)) + END.encode() * ends
        self.fast = tiktoken.Encoding("ranks", pat_str="[^\n]+\n" if self.word_end else BYTE_WORDS, special_tokens={},
                                      mergeable_ranks={b: n for n, b in enumerate(self.token_bytes) if b})
        self.closes = np.array([b.endswith(END.encode()) and len(b) > 1 for b in self.token_bytes])
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def bytes_of(self, ids: np.ndarray) -> bytes:
        """The text of byte-level ids, in UTF-8."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text's ids start,
        with the total at the end. A NULL text has none."""
        texts = pc.fill_null(texts, "")
        if self.word_end:
            lists = pc.ascii_split_whitespace(texts)
            words = lists.flatten().dictionary_encode()
            table, begin, counts = self._encoded(words.dictionary, self._words)
            which = words.indices.to_numpy()
            begin, counts = begin[which], counts[which]
            texts_at = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        else:
            table, begin, counts = self._encoded(texts, self._texts)
            texts_at = np.arange(len(texts) + 1)
        ends = np.append(0, np.cumsum(counts))
        return table[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], counts)], ends[texts_at]

    def _encoded(self, texts: pa.Array, fast) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A table of ids, and where in it each text's ids begin and how many
        they are: by ``fast`` for plain texts, by the tokenizer for the rest."""
        plain = pc.match_substring_regex(texts, PLAIN)
        for token in self.special:
            plain = pc.and_not(plain, pc.match_substring(texts, token))
        table, counts_plain = fast(texts.filter(plain))
        others = [np.array(self.ids(t), np.uint32) for t in texts.filter(pc.invert(plain)).to_pylist()]
        chosen = plain.to_numpy(zero_copy_only=False)
        order = np.argsort(~chosen, kind="stable")
        counts, begin = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
        counts[order] = np.append(counts_plain, [len(o) for o in others])
        begin[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([table, *others]), begin, counts

    def _texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(self.fast.encode_ordinary(t), np.uint32) for t in texts.to_pylist()]
        return np.concatenate([np.empty(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, each merged up to its own end."""
        tables, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for start in range(0, len(words), 50_000):
            marked = pc.replace_substring_regex(pc.utf8_lower(words.slice(start, 50_000)), LOWER_WORDS, r"\1" + END)
            ids = np.array(self.fast.encode_ordinary("".join(marked.to_pylist())), np.uint32)
            parts = np.cumsum(pc.count_substring(marked, END).to_numpy())
            tables.append(ids)
            counts.append(np.diff(np.append(0, np.append(0, np.flatnonzero(self.closes[ids]) + 1)[parts])))
        return np.concatenate(tables), np.concatenate(counts)
