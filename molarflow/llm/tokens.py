"""Token ids of whole texts, by the ``tokenizers`` library.

A byte-level tokenizer first splits a text at fixed places and then encodes
every piece by itself.  One such place is a space before anything but white
space, so ``TextEncoder`` cuts many texts there into runs, finds the distinct
ones with Arrow, has the library encode those it has not seen before, all
together, and puts the texts' ids together from them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spaces at which a text must not be cut are written as a private character.
_ODD_SPACE = re.compile(r" (?!\S)")
_NO_CUT = "\ue000"


def lots_of_texts(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes in the column ``text``, or
    one row with more: they bound the ids held in memory."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    first = done = 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, to be sent along with the tasks.

    ``path`` defaults to byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


class Remembered(dict):
    """A dictionary that works out missing values, and keeps up to ``most``."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < self.most:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    Up to ``remembered`` runs are kept.  Tokenizers of another kind, and texts
    that hold one of the tokenizer's added tokens, are encoded whole.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        pre = spec.get("pre_tokenizer") or {}
        self.by_run = (
            pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space")
            and pre.get("use_regex", True) and not spec.get("normalizer"))
        self.not_cut = [_NO_CUT, *[t["content"] for t in spec.get("added_tokens") or []]]
        # Byte-level vocabularies write a space as U+0120.
        vocabulary = self.tokenizer.get_vocab()
        self.has_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.has_space[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self.first = Remembered(self.whole, remembered // 10)
        self.after_space = {"": b""}
        self.remembered = remembered

    def _ids(self, texts: list[str]):
        """The ids of all texts, one after the other."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array([i for e in found for i in e.ids], "<u4")

    def whole(self, text: str) -> bytes:
        return self._ids([text]).tobytes()

    def _new_runs(self, runs: list[str]) -> dict[str, bytes]:
        """The ids of distinct runs, each with a space before it."""
        found = {r: self.whole(" " + r.replace(_NO_CUT, " ")) for r in runs if _NO_CUT in r}
        plain = [r for r in runs if _NO_CUT not in r]
        if plain:
            # Only the first token of each of these runs begins with a space.
            ids = self._ids([" " + " ".join(plain[i:i + 50]) for i in range(0, len(plain), 50)])
            starts = (4 * self.has_space[ids].nonzero()[0]).tolist()
            data = ids.tobytes()
            found.update(zip(plain, [data[a:b] for a, b in zip(
                starts, [*starts[1:], len(data)], strict=True)], strict=True))
        return found

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        heads, rests = [], []
        for text in texts:
            if self.by_run and not any(t in text for t in self.not_cut):
                head, _, rest = _ODD_SPACE.sub(_NO_CUT, text).partition(" ")
                heads.append(self.first[head.replace(_NO_CUT, " ")])
            else:
                heads.append(self.whole(text))
                rest = ""
            rests.append(rest)
        runs = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        coded = runs.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.after_space.get, distinct))
        new = self._new_runs([r for r, i in zip(distinct, ids) if i is None])
        if len(self.after_space) < self.remembered:
            self.after_space.update(new)
        joined = pa.array([new[r] if i is None else i for r, i in zip(distinct, ids)],
                          pa.large_binary()).take(coded.indices)
        _, offsets, data = joined.buffers()
        places = np.frombuffer(offsets, np.int64)[runs.offsets].tolist() if texts else []
        data = memoryview(data or b"")
        return [head + data[a:b] for head, a, b in zip(heads, places, places[1:])]


def worker_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker process.

    Spark reuses a worker for later tasks, which then profit from the pieces
    that earlier ones remembered.  The registry is a module entry because the
    package's own globals are sent along anew with every task.
    """
    import sys
    import types

    held = vars(sys.modules.setdefault("_worker_encoders", types.ModuleType("_worker_encoders")))
    key = str(hash(definition))
    if key not in held:
        # Spark runs a task on every core; more threads only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        held[key] = TextEncoder(definition)
    return held[key]
