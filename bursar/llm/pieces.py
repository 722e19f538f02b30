"""SentencePiece encoding and decoding by batched Viterbi search.

Works on models that build pieces by merging (BPE), with the ids that the
model's own library gives. Distinct words of a batch are encoded once; words
of equal length advance together, one character at a time. At each place, the
hash of every substring that ends there is looked up among the sorted piece
keys. A piece may follow the best piece so far if merging would leave the two
apart, and the longest such piece is kept as the way back.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.tables import documents

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
# Texts of about so many characters are encoded together; a task's memory grows with it.
BLOCK_CHARS = 4_000_000
IDS = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "n_ids": pa.int64(), "restored": pa.bool_()})
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.inf


def _keys(codes: np.ndarray) -> np.ndarray:
    """Hashes of equally long strings, one a row of code points."""
    found = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        found = found * _BASE + column.astype(np.uint64) + np.uint64(1)
    return found


@dataclass
class Vocabulary:
    """A model's pieces as arrays by id; the last row stands for a character that isn't a piece."""

    outputs: list[bytes]
    byte_ids: list[int]
    words: str
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    key: np.ndarray
    shift: np.ndarray
    sorted_keys: np.ndarray
    sorted_ids: np.ndarray
    first_bits: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these keys, -1 where there is none."""
        found = np.full(len(keys), -1)
        likely = np.flatnonzero(self.first_bits[keys >> np.uint64(44)])  # spares most searches
        keys = keys[likely]
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        found[likely] = np.where(self.sorted_keys[at] == keys, self.sorted_ids[at], -1)
        return found

    def stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces leaves just these two.

        The pieces are taken apart again, the later merge first. At no time may
        the two symbols that meet be a piece that would have been merged before
        the merge that was taken back.
        """
        apart, open_ = np.ones(len(first), bool), np.arange(len(first))
        until = np.full(len(first), _NEVER)
        while len(open_):
            joined = self.look_up(first_key(self, first, second))
            known = (joined >= 0) & (first < len(self.outputs)) & (second < len(self.outputs))
            clash = known & (np.where(known, self.rank[joined], _NEVER) < until)
            apart[open_[clash]] = False
            of_first = self.rank[first] > self.rank[second]
            more = ~clash & ((self.rank[first] >= 0) | (self.rank[second] >= 0))
            # of equal merges the one further left comes first
            until = np.where(of_first, self.rank[first], self.rank[second] + 0.5)[more]
            first, second = (np.where(of_first, self.right[first], first)[more], np.where(of_first, second, self.left[second])[more])
            open_ = open_[more]
        return apart


def first_key(pieces: Vocabulary, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The key of two pieces' joined text."""
    return pieces.key[first] * pieces.shift[second] + pieces.key[second]


def _last_merge(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two symbols that are merged into a piece at last; None if merging doesn't lead to it."""
    symbols = list(piece)
    while len(symbols) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if rank >= ranks[piece]:
            return None
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols[0], symbols[1]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file. Pieces must not hold a blank after another character."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    order = sorted((i for i in plain if len(names[i]) > 1), key=lambda i: -model.get_score(i))
    ranks = {names[i]: n for n, i in enumerate(order)}
    ids = {names[i]: i for i in plain}
    rank, parts = np.full(size + 1, -1.0), np.tile(np.arange(size + 1), (2, 1))
    usable = [i for i in plain if len(names[i]) == 1]
    for i in order:
        merge = _last_merge(names[i], ranks)
        if merge and all(x in ids for x in merge):
            rank[i], parts[0, i], parts[1, i] = ranks[names[i]], ids[merge[0]], ids[merge[1]]
            usable.append(i)
    length = np.array([len(x) for x in names] + [1])
    length[size] = 1
    key = np.zeros(size + 1, np.uint64)
    for n in np.unique(length[usable]):
        some = [i for i in usable if length[i] == n]
        key[some] = _keys(np.array([[ord(c) for c in names[i]] for i in some]))
    shift = np.array([pow(int(_BASE), int(n), 1 << 64) for n in length], np.uint64)
    by_key = np.array(usable)[np.argsort(key[usable])]
    outputs = [bytes([int(name[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else name.encode()
               for i, name in enumerate(names)]
    inside = "".join(sorted({c for i in usable if length[i] > 1 for c in names[i]} - {BLANK}))
    # a word's characters can be merged; any other character is a word by itself
    words = f"{BLANK}*[{re.escape(inside)}]+|{BLANK}+|[^{re.escape(inside)}]"
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    first_bits = np.zeros(1 << 20, bool)
    first_bits[key[by_key] >> np.uint64(44)] = True
    return Vocabulary(outputs, byte_ids, words, rank, parts[0], parts[1], length, key, shift, key[by_key], by_key, first_bits)


def encode_words(words: list[str], pieces: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and how many each word has.

    A character without a piece is a word by itself and becomes its bytes.
    """
    lengths = np.array([len(w) for w in words])
    none, longest = len(pieces.outputs), int(pieces.length[pieces.sorted_ids].max())
    counts, rows, places, found = np.zeros(len(words), np.int64), [], [], []
    for n in np.unique(lengths):
        here = np.flatnonzero(lengths == n)
        codes = np.array([words[i] for i in here]).view(np.uint32).reshape(len(here), n)
        back = np.full((len(here), n + 1), none)
        keys: dict[int, np.ndarray] = {}  # of the substrings that end here, by their start
        for end in range(1, n + 1):
            last = codes[:, end - 1].astype(np.uint64) + np.uint64(1)
            keys = {start: key * _BASE + last for start, key in keys.items() if end - start <= longest} | {end - 1: last}
            size = np.zeros(len(here), int)
            for start, key in keys.items():
                piece = pieces.look_up(key)
                good = np.flatnonzero((piece >= 0) & (size < end - start))
                if start:
                    pairs, at = np.unique(back[good, start] << 32 | piece[good], return_inverse=True)
                    good = good[pieces.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)[at]]
                back[good, end], size[good] = piece[good], end - start
        # all words go back from their ends together
        left, end = np.arange(len(here)), np.full(len(here), n)
        while len(left):
            piece = back[left, end]
            rows.append(here[left])
            places.append(end)
            found.append(piece)
            end = end - pieces.length[piece]
            left, end = left[end > 0], end[end > 0]
    row, place, ids = np.concatenate(rows), np.concatenate(places), np.concatenate(found)
    order = np.lexsort((place, row))
    row, ids = row[order], ids[order]
    strange = np.flatnonzero(ids == none)
    if len(strange):
        data = [[pieces.byte_ids[b] for b in words[i].encode("utf-8", "replace")] for i in row[strange]]
        more = np.array([len(x) for x in data])
        ids[strange] = [x[0] for x in data]
        after = np.repeat(strange + 1, more - 1)
        rest = [i for x in data for i in x[1:]]
        row, ids = np.insert(row, after, np.repeat(row[strange], more - 1)), np.insert(ids, after, rest)
    counts += np.bincount(row, minlength=len(words))
    return ids.astype(np.int32), counts


def encode_texts(texts: list[str | None], pieces: Vocabulary) -> list[np.ndarray]:
    """The ids of every text; null and empty texts have none."""
    cut = re.compile(pieces.words, re.DOTALL)
    index: dict[str, int] = defaultdict(count().__next__)
    number = index.__getitem__
    at = [np.fromiter(map(number, cut.findall(BLANK + text.replace(" ", BLANK))), np.int32) if text else None for text in texts]
    if not index:
        return [np.empty(0, np.int32) for _ in texts]
    flat, sizes = encode_words(list(index), pieces)
    starts = np.cumsum(sizes) - sizes

    def gather(words: np.ndarray | None) -> np.ndarray:
        if words is None:
            return flat[:0]
        size = sizes[words]
        ends = np.cumsum(size)
        return flat[np.repeat(starts[words] - ends + size, size) + np.arange(ends[-1])]

    return [gather(words) for words in at]


def decode_ids(ids: np.ndarray, outputs: list[bytes]) -> str:
    """The text of a list of ids."""
    return b"".join([outputs[i] for i in ids.tolist()]).decode("utf-8", "replace").replace(BLANK, " ")[1:]


def encode_batch(batch: pa.RecordBatch, pieces: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Rows of ``IDS`` for a batch of ``doc_id`` and ``text``, of which only a block is held as Python strings at a time."""
    chars = np.cumsum(pc.utf8_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.unique(chars // BLOCK_CHARS, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        some = batch.slice(start, end - start)
        texts = some["text"].to_pylist()
        ids = encode_texts(texts, pieces)
        same = [decode_ids(x, pieces.outputs) == (text or "") for x, text in zip(ids, texts, strict=True)]
        yield pa.record_batch([some["doc_id"], pa.array(ids, IDS.field("ids").type), pa.array([len(x) for x in ids]), pa.array(same)], schema=IDS)


def tokenise(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode it again.

    Returns ``doc_id``, ``ids``, ``n_ids`` and ``restored``, whether decoding
    gives the text back; it doesn't where the text holds the model's own sign
    for blanks. Null texts have no ids. Rows are encoded one by one.
    """
    pieces = load_vocabulary(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from encode_batch(batch, pieces)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, restored boolean")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids under the model in the folder that TOKENIZER_DIR names."""
    return tokenise(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def tokenise_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every document of a corpus, ready for training."""
    return tokenise(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
