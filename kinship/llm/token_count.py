"""Exact token counts without running the whole tokenizer.

Most words of ordinary text are a single token. Which vocabulary entries stand
alone is proved once, by merging the characters of every entry and keeping
those that end up as one token. A text is then split into words, words with a
proof count one, and only the others are merged.
"""

from __future__ import annotations

import json
import unicodedata

import regex
from pyspark.sql import DataFrame

from kinship.llm.texts import map_texts

# A worker forgets the lengths of merged words when it holds this many; they are merged again when met.
REMEMBERED_WORDS = 1_000_000


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in plain}
    others = (b for b in range(256) if b not in letters)
    letters |= {b: chr(0x100 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


LETTERS = _byte_letters()


class TokenLengths(dict):
    """Tokens of each word, merged when first asked for.

    ``ranks`` orders the merges; ``suffix`` marks the last letter of a word.
    """

    def __init__(self, ranks: dict[tuple[str, str], int], suffix: str):
        super().__init__()
        self.ranks, self.suffix, self.proved = ranks, suffix, {}

    def merged(self, letters: list[str]) -> int:
        """Number of tokens left when no merge applies any more."""
        ranks = self.ranks
        while len(letters) > 1:
            best = min((ranks.get(pair, 1 << 60), pair) for pair in zip(letters, letters[1:]))
            if best[0] == 1 << 60:
                break
            (a, b), joined, i = best[1], [], 0
            while i < len(letters):
                if i + 1 < len(letters) and letters[i] == a and letters[i + 1] == b:
                    joined.append(a + b)
                    i += 2
                else:
                    joined.append(letters[i])
                    i += 1
            letters = joined
        return len(letters)

    def prove(self, vocabulary: list[str]) -> None:
        """Keep the vocabulary's whole words that merge into exactly one token."""
        codes = {letter: b for b, letter in enumerate(LETTERS)}
        for entry in vocabulary:
            body = entry[: len(entry) - len(self.suffix)]
            if entry.endswith(self.suffix) and body and self.merged([*body[:-1], body[-1] + self.suffix]) == 1:
                try:
                    self.proved[bytes(codes[c] for c in body).decode()] = 1
                except UnicodeDecodeError:
                    pass  # a part of a character is never a word of a text
        self.update(self.proved)

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.update(self.proved)
        letters = [LETTERS[b] for b in word.encode()]
        letters[-1] += self.suffix
        n = self[word] = self.merged(letters)
        return n


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file's own library does.

    Serves byte-level merge vocabularies with a word-end mark whose texts are
    composed (NFC), lower-cased and split by one pattern. Special strings in a
    text are one token each.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path} is no merge vocabulary with word ends")
        pairs = (tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])
        self.lengths = TokenLengths({pair: i for i, pair in enumerate(pairs)}, model["end_of_word_suffix"])
        self.lengths.prove(list(model["vocab"]))
        self.pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"])

    def count(self, text: str) -> int:
        parts = regex.split(self.special, text) if self.special and "<|" in text else [text]
        lengths, n = self.lengths, len(parts) - 1
        for part in parts:
            if not part.isascii():
                # Each capital sigma becomes the same small letter, wherever it stands in a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            n += sum(map(lengths.__getitem__, regex.findall(self.pattern, part.lower())))
        return n


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    ``tokenizer`` is a tokenizer file that the session's driver can read. Null
    and empty texts have no bytes and no tokens; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer))

    def describe(texts: list[bytes]) -> dict:
        counts = [shared.value.count(t.decode()) for t in texts]
        return {"n_bytes": [len(t) for t in texts], "n_tokens": counts, "over_limit": [n > limit for n in counts]}

    return map_texts(docs, describe, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, key, text)
