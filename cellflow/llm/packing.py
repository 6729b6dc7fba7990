"""Packing documents into sequences of bounded length.

Documents are tokenised, cut only where longer than a sequence, and packed
with best-fit decreasing: the longest piece first, each into the fullest
sequence that still takes it.

Scale.  Pieces are dealt into partitions of about ``PARTITION_PIECES`` that
are packed on their own.  Dual-feasible functions give each partition a lower
bound on the number of sequences that any packing needs.  A partition that
meets its bound is certified and stays as it is; the others have a gap, and
the pieces in their unfilled sequences are dealt anew among them and packed
again, as long as that saves sequences.  Texts are read once; afterwards only
piece lengths move.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.frames import settled

SEQUENCE = 4096
END = 1
PARTITION_PIECES = 50_000
MAX_EXCHANGES = 4
#: Words whose tokens each task keeps; when there are more, those before are kept beside the new ones once.
WORD_CACHE = 500_000
#: Texts tokenised together, so that their new words are looked up at once.
TEXTS = 256
#: Stands between words whose runs are put together; words that hold it are looked up on their own.
BETWEEN = "\x01"
APART = f" {BETWEEN} "
#: The runs into which the vocabulary splits lower-case ASCII text, and how its special tokens begin.
RUN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
SPECIAL = "<|"
#: What the vocabulary's last token of a run ends with.
RUN_END = "</w>"
TOKENIZER_FILE = "word_bpe_49k.json"

_tokenizers: dict[str, WordTokens] = {}


class WordTokens(dict):
    """Token ids of blank-separated words as little-endian uint32 bytes.

    The vocabulary drops white space before it merges anything, so a text's
    ids are those of its words in order.  It splits words into runs of letters,
    digits and marks.  New runs are looked up together as one text, whose ids
    are cut after the tokens that end a run.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        (self.between,) = np.frombuffer(self._ids(BETWEEN), "<u4")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[[i for token, i in vocabulary.items() if token.endswith(RUN_END)]] = True
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self) > WORD_CACHE:
            self.before = dict(self)
            self.clear()
        new = [word for word in set().union(*split) if word not in self]
        if self.before:
            self.update((word, self.before[word]) for word in new if word in self.before)
            new = [word for word in new if word not in self]
        self._add(new)
        return (b"".join(map(self.__getitem__, words)) for words in split)

    def forget(self) -> None:
        """Drop all words, which take far more memory than the vocabulary."""
        self.clear()
        self.before = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _add(self, words: list[str]) -> None:
        """Store new words; those in ASCII are put together from their runs, which are far fewer."""
        in_runs, others = [], []
        for word in words:
            alone = not word.isascii() or BETWEEN in word or SPECIAL in word
            (others if alone else in_runs).append(word)
        self.update((word, self._ids(word)) for word in others)
        runs = RUN.findall(APART.join([*in_runs, ""]).lower())
        new = [run for run in set(runs) if run not in self]
        ids = self._ids(" ".join(new))
        self._cut(new, ids, self.ends_run[np.frombuffer(ids, "<u4")], 0)
        ids = b"".join(map(self.__getitem__, runs))
        self._cut(in_runs, ids, np.frombuffer(ids, "<u4") == self.between, 1)

    def _cut(self, words: list[str], ids: bytes, last: np.ndarray, dropped: int) -> None:
        """Store the ids of ``words``: each word's end where ``last`` holds, without the ``dropped`` ids there."""
        begin = 0
        for word, end in zip(words, (4 * np.flatnonzero(last) + 4).tolist(), strict=True):
            self[word] = ids[begin : end - 4 * dropped]
            begin = end


def word_tokens(path: str) -> WordTokens:
    """The worker's own store of words, whose vocabulary is read once for all tasks.

    A function of this module, as Spark would send each task a copy of a store
    that the task's function names itself.  Spark keeps workers for later jobs,
    so each task empties the store when it ends.
    """
    if path not in _tokenizers:
        _tokenizers[path] = WordTokens(path)
    return _tokenizers[path]


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenised documents in pieces of at most ``SEQUENCE`` ids, each document ended by id 1.

    Returns doc_id, piece, start, length and ids_crc32.  NULL texts count as empty.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = tokenizer or tokenizer_path()
        words = word_tokens(path)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch["text"]]
            encoded = (ids for i in range(0, len(texts), TEXTS) for ids in words.encode(texts[i : i + TEXTS]))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * SEQUENCE)):
                    part = ids[at : at + 4 * SEQUENCE]
                    rows.append((doc_id, i, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})
        words.forget()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int = SEQUENCE) -> int:
    """Sequences that any packing of ``lengths`` needs, by two families of dual-feasible functions."""
    n = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    count, total = np.cumsum(n), np.cumsum(n * size)
    best = -(-int(total[-1]) // capacity)
    k = np.arange(1, capacity // 2 + 1)
    # Above capacity - k a piece counts as a whole sequence, below k as nothing.
    whole = count[-1] - count[capacity - k]
    between = total[capacity - k] - total[k - 1]
    best = max(best, int((whole + -(-between // capacity)).max()))
    for p in range(1, 21):  # (p + 1) times the size, rounded down to whole sequences, over p
        scaled = (p + 1) * size
        value = np.where(scaled % capacity == 0, size * p, scaled // capacity * capacity)
        best = max(best, -(-int((n * value).sum()) // (p * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and how full each sequence is."""
    order = np.argsort(-lengths, kind="stable")
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fill: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a sequence has room for exactly r more ids
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = some >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                some ^= 1 << room
        else:
            room, s = capacity, len(fill)
            fill.append(0)
        where[i], offset[i] = s, fill[s]
        fill[s] += length
        if room > length:
            with_room[room - length].append(s)
            some |= 1 << (room - length)
    return where, offset, np.array(fill, np.int64)


def _pack(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values(["length", "row"])
    lengths = part["length"].to_numpy(dtype=np.int64)
    where, offset, fill = best_fit_decreasing(lengths)
    gap = len(fill) - lower_bound(lengths)
    return part.assign(sequence=where, offset=offset, filled=fill[where], gap=gap)


def _packed(rows: DataFrame, exchange: int) -> DataFrame:
    """``rows`` (row, length) packed in partitions; adds sequence_id, offset and open (can be exchanged)."""
    parts = -(-rows.count() // PARTITION_PIECES) or 1
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row", F.lit(exchange)), F.lit(parts)))
    shape = "row long, length long, part long, sequence long, offset long, filled long, gap long"
    packed = dealt.select("row", "length", "part").groupBy("part").applyInPandas(_pack, shape)
    number = F.lit(exchange << 56) + F.shiftleft("part", 24) + F.col("sequence")
    is_open = (F.col("gap") > 0) & (F.col("filled") < SEQUENCE)
    return settled(packed.select("row", "length", number.alias("sequence_id"), "offset", is_open.alias("open")), "packing")


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its place in a sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    A NULL or empty text is the end id alone.  Repeated rows are packed as
    often as they occur.
    """
    items = settled(pieces(docs, tokenizer).withColumn("row", F.monotonically_increasing_id()), "packing")
    packed = _packed(items.select("row", "length"), 0)
    done = packed.where("NOT open")
    rest = packed.where("open")
    for exchange in range(1, MAX_EXCHANGES + 1):
        before = rest.select("sequence_id").distinct().count()
        if before < 2:
            break
        again = _packed(rest.select("row", "length"), exchange)
        if again.select("sequence_id").distinct().count() >= before:
            break
        done, rest = done.unionByName(again.where("NOT open")), again.where("open")
    places = done.unionByName(rest).select("row", "sequence_id", "offset")
    return items.join(places, "row").drop("row")
