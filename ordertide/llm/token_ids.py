"""Token ids of whole texts, encoded word by word inside Arrow batches.

A byte-level BPE with the usual split pattern never joins text across a space that precedes a visible
character.  Texts are cut there, distinct pieces are encoded once, and the ids are put together again; the
result equals encoding the whole text.  The ids of known pieces are kept from slice to slice, up to a bound.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.text_batches import Texts

#: Id appended to each document.
END_ID = 2
#: Texts are encoded in slices of about so many bytes; larger ones repeat more of their pieces.
ENCODE_BYTES = 1 << 20
#: Distinct pieces that are handed to the tokenizer as one text.
JOINED = 512
#: Texts that the tokenizer gets at once.
BATCH = 16
#: Pieces and their bytes that a worker remembers; beyond that it starts anew with those of the next slice.
KNOWN_PIECES = 250_000
KNOWN_BYTES = 16 << 20


def tokenizer_path() -> str:
    """Default tokenizer file: ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _safe_after_space() -> np.ndarray:
    """Bytes that begin a visible character; lead bytes shared with Unicode spaces are left out."""
    codes = np.arange(256)
    return ((codes > 0x20) & (codes < 0x7F)) | ((codes >= 0xC3) & ~np.isin(codes, (0xE1, 0xE2, 0xE3)))


_SAFE_AFTER_SPACE = _safe_after_space()


class Encoder:
    """Encodes slices of texts with one tokenizer file."""

    def __init__(self, path: str):
        # a task has one core; more threads would each hold memory of their own
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.has_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; a few texts at a time, as the library holds far more than the ids of a batch."""
        parts = (texts[i : i + BATCH] for i in range(0, len(texts), BATCH))
        return [np.array(e.ids, np.uint32) for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids end to end that hold those of distinct pieces, and where each piece's ids start and how many they are."""
        where = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64)
        new = np.flatnonzero(where < 0)
        if len(self.known) + len(new) > KNOWN_PIECES or self.known.nbytes > KNOWN_BYTES:
            self._forget()
            new = np.arange(len(pieces))
        added = pieces.take(pa.array(new))
        ids, starts, counts = self._encoded(added)
        where[new] = len(self.counts) + np.arange(len(new))
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.counts, self.ids = np.concatenate([self.counts, counts]), np.concatenate([self.ids, ids])
        self.known = pa.concat_arrays([self.known, added])
        return self.ids, self.starts[where], self.counts[where]

    def _encoded(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of new pieces end to end, and where each piece's ids start and how many they are.

        A piece with a single space, at its start, is encoded together with others: its first id is then
        the only one that holds a space.
        """
        held = Texts(pieces)
        spaces = np.concatenate([[0], np.cumsum(held.data == 0x20)])
        size = np.diff(held.offsets)
        plain = (np.diff(spaces[held.offsets]) == 1) & (size > 1)
        begin = held.offsets[:-1][plain]
        plain[plain] = (held.data[begin] == 0x20) & _SAFE_AFTER_SPACE[held.data[begin + 1]]
        whole = held.data.tobytes()
        for token in (t for t in self.added if t in whole):
            plain &= ~pc.match_substring(pieces, token.decode()).to_numpy(zero_copy_only=False)
        together = Texts(pieces.filter(pa.array(plain)))
        edges = together.offsets[[*range(0, len(together), JOINED), len(together)]]
        raw = together.data.tobytes()
        joined = self._batch([raw[a:b].decode() for a, b in zip(edges, edges[1:])])
        alone = self._batch(pieces.filter(pa.array(~plain)).to_pylist())
        ids = np.concatenate([*joined, *alone, np.zeros(0, np.uint32)])
        n = sum(map(len, joined))
        starts = np.zeros(len(pieces), np.int64)
        starts[plain] = np.flatnonzero(self.has_space[ids[:n]])
        lengths = np.array([len(x) for x in alone], np.int64)
        starts[~plain] = n + np.cumsum(lengths) - lengths
        counts = np.zeros(len(pieces), np.int64)
        counts[plain] = np.diff(np.append(starts[plain], n))
        counts[~plain] = lengths
        return ids, starts, counts

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``END_ID``, and the offsets between texts."""
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.full(len(texts), END_ID, "<u4"), np.arange(len(offsets))
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & _SAFE_AFTER_SPACE[data[1:]]
        raw = data.tobytes()
        for token in self.added:  # the tokenizer takes these out first, so that spaces before them stay together
            at = raw.find(token)
            while at >= 0:
                cut[max(at - 1, 0) : at + len(token)] = False
                at = raw.find(token, at + 1)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
        coded = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).dictionary_encode()
        ids, starts, counts = self._pieces(coded.dictionary)
        which = coded.indices.to_numpy()
        taken = counts[which]
        ends = np.cumsum(taken)
        out = ids[np.repeat(starts[which] - ends + taken, taken) + np.arange(ends[-1])]
        before = np.concatenate([[0], ends])[np.searchsorted(bounds, offsets)]
        return np.insert(out, before[1:], END_ID).astype("<u4"), before + np.arange(len(offsets))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
