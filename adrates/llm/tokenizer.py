"""Tokenizers of public vocabulary files, loaded from bytes so that executors need no file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Characters that byte-level BPE splitting counts as white space.
_SPACE = " \t-\r" + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = re.compile(f"[^{_SPACE}]+")
# White space other than single spaces and single line breaks between words.
_UNUSUAL = "  | \n|\n |\n\n|[" + _SPACE.replace(" ", "").replace("\t-\r", "\t\v\f\r") + "]"
MOST_PIECES = 1_000_000
WORDS_AT_ONCE = 2048


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file (a few MB, fixed) once and send it to all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast((path.endswith(".model"), file.read()))


@lru_cache(maxsize=2)
def load_tokenizer(shared: tuple[bool, bytes]) -> JsonTokenizer | PieceTokenizer:
    """The tokenizer of one worker process; kept between its tasks."""
    is_model, content = shared
    return PieceTokenizer(content) if is_model else JsonTokenizer(content)


def _pieces(text: str) -> list[str]:
    """Cut a text into pieces that encode by themselves.

    Most pieces are a space and a word, written as the word alone.  One that
    starts with a line break is written as it is, any other after a space.
    """
    return [p[1:] if p[0] == " " and p[1:2] not in (" ", "\n") else p if p[0] == "\n" else " " + p for p in _PIECES.findall(text)]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values, pa.uint32()))


class JsonTokenizer:
    """A ``tokenizers`` vocabulary.

    Byte-level BPE never joins a non-space character with white space after
    it, and what it makes of the text after such a place depends on nothing
    before it.  Such a text is cut there, and each distinct piece encoded once.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(content.decode())
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{_SPACE}]", t["content"]) for t in spec["added_tokens"])
        )
        vocabulary = self.library.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token[:1] == "\u0120"]] = True  # byte-level BPE writes a space so
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}  # of each known piece in ``ids``
        self.ids = _lists(np.zeros(0, np.uint32), np.zeros(0, np.int64))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids; a null text has none."""
        texts = texts.fill_null("")
        if not self.by_piece:
            return self._encode(texts.to_pylist())
        if len(self.places) > MOST_PIECES:
            self._forget()
        # A line break put before a text is a piece's start there, so the text's first word is like any other.
        led = pc.binary_join_element_wise("\n", texts, "")
        unusual = pc.match_substring_regex(led, _UNUSUAL)
        plain = pc.split_pattern(pc.replace_substring(led.filter(pc.invert(unusual)), "\n", " \n"), " ")
        encoded = self._encode_pieces(plain, skip=2)  # the space and the line break
        if len(plain) == len(texts):
            return encoded
        others = self._encode_pieces(pa.array(map(_pieces, texts.filter(unusual).to_pylist()), pa.list_(pa.string())), skip=0)
        order = np.argsort(np.argsort(unusual.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([encoded, others]).take(pa.array(order))

    def _encode_pieces(self, pieces: pa.ListArray, skip: int) -> pa.ListArray:
        """The ids of lists of pieces, each list without its first ``skip`` ids."""
        found = pieces.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        places = np.fromiter(map(self.places.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            self._learn(distinct[missing].tolist())
            places[missing] = np.fromiter(map(self.places.get, distinct[missing]), np.int64, len(missing))
        ids = self.ids.take(pa.array(places[found.indices.to_numpy()]))
        ends = ids.offsets.to_numpy()[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        values, sizes = ids.values.to_numpy(), np.diff(ends)
        if skip and len(sizes):
            kept = np.ones(len(values), bool)
            kept[(ends[:-1, None] + np.arange(skip)).ravel()] = False
            values, sizes = values[kept], sizes - skip
        return _lists(values, sizes)

    def _learn(self, pieces: list[str]) -> None:
        words = [p for p in pieces if _WORD.fullmatch(p)]
        others = [p for p in pieces if not _WORD.fullmatch(p)]
        made = [self._encode([p[1:] if p[:1] == " " else p if p[:1] == "\n" else " " + p for p in others])]
        for low in range(0, len(words), WORDS_AT_ONCE):
            made.append(self._encode_words(words[low : low + WORDS_AT_ONCE]))
        self.places.update(zip([*others, *words], range(len(self.ids), len(self.ids) + len(pieces))))
        self.ids = pa.concat_arrays([self.ids, *made])

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one text, which takes half as long, and cut its ids where a token starts with a space."""
        ids = self._encode([" " + " ".join(words)]).values.to_numpy()
        starts = np.flatnonzero(self.after_space[ids])
        return _lists(ids, np.diff(np.append(starts, len(ids)))) if len(starts) == len(words) else self._encode([" " + w for w in words])

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = [np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return _lists(np.concatenate([np.zeros(0, np.uint32), *ids]), np.array(list(map(len, ids)), np.int64))

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first and end character of each token."""
        encoding = self.library.encode(text, add_special_tokens=False)
        spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        return np.array(encoding.ids, np.int64), spans[:, 0], spans[:, 1]


class PieceTokenizer:
    """A ``sentencepiece`` model."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids; a null text has none."""
        return pa.array(self.library.encode(texts.fill_null("").to_pylist(), num_threads=1), pa.list_(pa.uint32()))

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pieces = self.library.encode(text, out_type="immutable_proto").pieces
        spans = np.array([(p.id, p.begin, p.end) for p in pieces], np.int64).reshape(-1, 3)
        return spans[:, 0], spans[:, 1], spans[:, 2]
