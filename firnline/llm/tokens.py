"""Fast whole-text tokenising with a byte-level BPE vocabulary.

Text repeats its words, so a batch is cut where a byte-level tokenizer always
begins a new token: before a space or line break between two visible characters,
and before a punctuation mark that follows a letter or digit.  Only the distinct
pieces go through the tokenizer; their ids are then copied to every place where
the piece stands.  The result equals encoding each text as a whole.
"""

from __future__ import annotations

import os
import string
from functools import cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa

from firnline.llm.text_arrays import text_bytes

#: Pieces that a task remembers between batches; only its speed depends on it.
REMEMBERED = 400_000
#: ASCII letters and digits among the byte values.
_WORD = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes Arrow string columns; make one per task, or take the worker's ``shared_encoder``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.widths[i] = len(token)  # one character stands for one byte
        # Added tokens are found in the text before it is split, so no cut may fall inside one.
        joined = {c for token in self.tokenizer.get_added_tokens_decoder().values()
                  for c in token.content[1:].encode()}
        self.breaks, self.marks = np.zeros(256, bool), np.zeros(256, bool)
        self.breaks[[c for c in b" \n" if c not in joined]] = True
        self.marks[[c for c in string.punctuation.encode() if c not in joined]] = True
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (uint32), and where each row's ids begin (and the last end)."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        bounds = np.concatenate([offsets, self._cuts(data)])
        bounds.sort(kind="stable")
        bounds = bounds[np.append(True, bounds[1:] != bounds[:-1])]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1,
            [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary.to_pylist())
        which = pieces.indices.to_numpy()
        lengths = counts[which]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1]) + np.repeat(starts[which] - ends + lengths, lengths)
        return ids[places], np.append(0, ends)[np.searchsorted(bounds, offsets)]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions of breaks with a visible ASCII or Latin-1 letter byte on either side, and of marks after words."""
        breaks = np.flatnonzero(self.breaks[data])
        breaks = breaks[(breaks > 1) & (breaks < len(data) - 1)]
        before, after = data[breaks - 1], data[breaks + 1]
        visible_before = ((before > 32) & (before < 127)) | (data[breaks - 2] == 0xC3)
        visible_after = ((after > 32) & (after < 127)) | (after == 0xC3)
        marks = np.flatnonzero(_WORD[data[:-1]] & self.marks[data[1:]]) + 1
        return np.concatenate([breaks[visible_before & visible_after], marks])

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many pieces, and where in them each given piece's ids begin and how many they are."""
        which = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(which < 0)
        new = [pieces[i] for i in missing.tolist()]
        # Pieces that begin with the break and end visibly can be encoded in one run.
        joined = np.fromiter((p[:1] in (b" ", b"\n") and p[1:2] > b" " and (32 < p[-1] < 127 or p[-2] == 0xC3)
                              for p in new), bool, len(new))
        missing = np.concatenate([missing[joined], missing[~joined]])
        new, alone = [*compress(new, joined)], [*compress(new, ~joined)]
        ids, counts = [self.ids], [self.counts]
        for low in range(0, len(new), 1024):
            run = new[low:low + 1024]
            found = np.array(self._encode([b"".join(run).decode()])[0], np.uint32)
            ends = np.searchsorted(np.cumsum(self.widths[found]), np.cumsum([*map(len, run)])) + 1
            ids.append(found)
            counts.append(np.diff(ends, prepend=0))
        for found in self._encode([p.decode() for p in alone]):
            ids.append(np.array(found, np.uint32))
            counts.append(np.array([len(found)]))
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        starts = np.cumsum(counts) - counts
        which[missing] = np.arange(len(self.counts), len(counts))
        if len(self.known) < REMEMBERED:
            self.known.update(zip(new + alone, range(len(self.counts), len(counts))))
            self.ids, self.starts, self.counts = ids, starts, counts
        return ids, starts[which], counts[which]


@cache
def shared_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that run in the same Python worker, with the pieces it remembers."""
    return TextEncoder(path)
