"""Token ids of whole texts with a ``tokenizers`` vocabulary.

Byte-pair encoding works within words, so a text may be cut at single spaces
and each distinct piece encoded once.  Whether and how that is exact depends on
the vocabulary's own rules (`_cut_rule`); every other text is encoded whole.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.workers import worker_state

ship_by_value(__name__)

#: Pieces remembered by a worker before it starts afresh; bounds its memory, not its results.
REMEMBERED_PIECES = 1_600_000
END_MARKS = ".,"


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _cut_rule(config: dict) -> str | None:
    """How ids depend on single spaces: a space is "kept" as the start of the next word,
    "dropped" altogether, or neither is certain (None)."""
    pre = config.get("pre_tokenizer") or {}
    if not config.get("normalizer") and pre.get("type") == "ByteLevel":
        return "kept" if pre.get("use_regex") and not pre.get("add_prefix_space") else None
    first = (pre.get("pretokenizers") or [{}])[0]
    if first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert"):
        return "dropped"
    return None


class TextEncoder:
    """Encodes batches of texts to ids, as little-endian unsigned 32-bit bytes.

    A batch is cut and its distinct pieces are found by Arrow, and the ids of known
    pieces are put together by numpy; Python sees every distinct piece only.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.highest = max(self.tokenizer.get_vocab().values())
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self.cut = _cut_rule(json.loads(vocabulary)) if self.marks else None
        if self.cut == "dropped" and self.tokenizer.encode(" ", add_special_tokens=False).ids:
            self.cut = None
        self.lower = '"Lowercase"' in json.dumps(json.loads(vocabulary).get("normalizer"))
        # Of a word of letters alone, one token begins with the space before it, or one ends the word.
        edge = {"kept": lambda t: t.startswith("\u0120"), "dropped": lambda t: t.endswith("</w>")}.get(self.cut)
        self.edge = np.zeros(self.highest + 1, bool)
        if edge and not any(m[:2].isalpha() for m in self.marks):
            self.edge[[i for t, i in self.tokenizer.get_vocab().items() if edge(t)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the number of a piece, or -1 if it can't stand alone
        self.ids = np.zeros(0, "<u4")  # of all numbered pieces, end to end
        self.ends = np.zeros(1, np.int64)  # piece i has the ids from ends[i] to ends[i + 1]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if texts.offset:  # some of Arrow's string functions misread slices
            texts = pa.array(texts.to_pylist(), texts.type)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.cut:
            return [self.whole(t) for t in texts.to_pylist()]
        even = texts
        if self.cut == "dropped":
            # lower-casing first, where the vocabulary does so anyway, leaves fewer distinct pieces
            even = pc.replace_substring(pc.ascii_lower(texts) if self.lower else texts, "\n", " ")
        cut = pc.split_pattern(even, " ")
        bounds = cut.offsets.to_numpy().astype(np.int64)
        flat = cut.values.dictionary_encode()
        pieces, which = flat.dictionary.to_numpy(zero_copy_only=False).tolist(), flat.indices.to_numpy()
        if self.cut == "kept":  # a blank marks the start of a text, where no space precedes the word
            which, starts = which.copy(), bounds[:-1]
            first = [" " + pieces[i] for i in which[starts]]
            which[starts] = np.arange(len(pieces), len(pieces) + len(first))
            pieces += first
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        self._learn(list(set(pieces).difference(self.known)))
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        begin, size = self.ends[number], np.where(number < 0, 0, self.ends[number + 1] - self.ends[number])
        sizes = size[which]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin[which] - after[:-1], sizes) + np.arange(after[-1])]
        places = after[bounds]
        out = [ids[a:b].tobytes() for a, b in zip(places[:-1].tolist(), places[1:].tolist())]
        for i in np.unique(np.searchsorted(bounds, np.flatnonzero((number < 0)[which]), "right") - 1).tolist():
            out[i] = self.whole(texts[i].as_py())  # has a piece that can't stand alone
        return out

    def _stands_alone(self, piece: str) -> bool:
        if any(m[:2].lower() in piece.lower() for m in self.marks):
            return False
        if self.cut == "dropped":
            return True
        word = piece[1:] if piece[:1] == " " else piece
        return bool(word) and not word[-1].isspace() and (piece[0] == " " or not word[0].isspace())

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and number them.

        A full stop or comma behind a letter is a word of its own in every rule, so
        such pieces are put together from their parts.
        """
        if not pieces:
            return
        ended = [p for p in pieces if p[-1:] in END_MARKS and p[-2:-1].isalpha()]
        marks = [" " + m if self.cut == "kept" else m for m in END_MARKS]
        bare = set(pieces).difference(ended).union((p[:-1] for p in ended), marks)
        letters = [p for p in bare if p.isalpha()]
        found = self._encode_words(letters)
        found |= self._encode_apart([p for p in bare if p not in found and self._stands_alone(p)])
        for p in ended:
            if (word := found.get(p[:-1])) is not None:
                found[p] = word + found[marks[END_MARKS.index(p[-1])]]
        new = [p for p in pieces if p in found]
        self.known.update(dict.fromkeys(pieces, -1))
        self.known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new))))
        raw = [found[p] for p in new]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(raw), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(r) // 4 for r in raw], dtype=np.int64)])

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode words of letters alone as one text, and leave out those whose tokens can't be told apart in it."""
        found = {}
        for i in range(0, len(words), 1024):
            some = words[i:i + 1024]
            joined = self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids
            ids = np.array(joined, "<u4")
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) == len(some):  # every word has one at least, so each has just one
                bounds = [*(edges * 4).tolist(), len(ids) * 4] if self.cut == "kept" else [0, *(edges * 4 + 4).tolist()]
                raw = ids.tobytes()
                found.update(zip(some, [raw[a:b] for a, b in zip(bounds, bounds[1:])]))
        return found

    def _encode_apart(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode pieces together, kept apart by a special token."""
        mark, found = self.marks[0], {}
        number = self.tokenizer.token_to_id(mark)
        for i in range(0, len(pieces), 64):
            some = pieces[i:i + 64]
            parts = [p[1:] if p[0] == " " else " " + p for p in some] if self.cut == "kept" else some
            joined = self.tokenizer.encode_batch_fast([mark.join(parts)], add_special_tokens=False)[0].ids
            ids = np.array(joined, "<u4")
            ends = np.append(np.flatnonzero(ids == number), len(ids)) * 4
            raw, start = ids.tobytes(), 0
            for piece, end in zip(some, ends.tolist()):
                found[piece] = raw[start:end]
                start = end + 4
        return found


def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this worker process, built once per vocabulary."""
    return worker_state(f"encoder_{zlib.crc32(vocabulary.encode()):08x}", lambda: TextEncoder(vocabulary))
