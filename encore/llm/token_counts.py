"""Token counts of whole texts under a unigram model, without tokenizing each word.

A text's pre-tokens are its words, each with a mark for the space before it. The
distinct ones of a block of text form a trie, and the best segmentation up to a
prefix is worked out once for all pre-tokens that share it: from each shorter
prefix and the piece that leads on from there. A pre-token's end holds its number
of tokens, which its every occurrence then looks up.

The trie is kept level by level in numpy arrays: the nodes at one depth are the
distinct prefixes of that length, known by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import mix, word_blocks

#: Text whose distinct words share a trie.
TRIE_BYTES = 4 << 20
#: Bytes of a word from which on it is counted alone. Such words, like pages in scripts without spaces, share no prefixes.
LONG_WORD = 200
#: Positions of a long word whose pieces are looked up at once.
LONG_STEP = 1 << 16
#: Log probability of one byte of a character that no piece covers; each counts as a token.
BYTE_SCORE = -30.0

_SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(_BASE) + byte + 1) & ((1 << 64) - 1)
    return value


@dataclass
class UnigramModel:
    """Pieces by hash, ascending, with their log probabilities and lengths in bytes."""

    hashes: np.ndarray
    scores: np.ndarray
    sizes: np.ndarray
    maybe: np.ndarray  #: whether any piece has these last bits in its mixed hash

    @classmethod
    def of(cls, pieces: dict[str, float]) -> UnigramModel:
        raw = {p.encode(): s for p, s in pieces.items() if p}
        hashes = np.array([_hash(p) for p in raw], np.uint64)
        order = np.argsort(hashes)
        maybe = np.zeros(1 << 20, bool)
        maybe[(mix(hashes) >> np.uint64(44)).astype(np.int64)] = True
        return cls(
            hashes[order], np.array(list(raw.values()))[order], np.array([len(p) for p in raw])[order], maybe
        )

    @classmethod
    def from_file(cls, path: str) -> UnigramModel:
        """The pieces of a sentencepiece file, which lists them by falling frequency.

        Their probabilities follow from their places by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        total = np.log(np.sum(1 / np.arange(1, len(ids) + 1)))
        return cls.of({model.id_to_piece(i): float(-np.log(n + 1) - total) for n, i in enumerate(ids)})

    def score(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Log probability of each string of ``size`` bytes, minus infinity if it is no piece."""
        out = np.full(len(hashes), -np.inf)
        known = np.flatnonzero(self.maybe[(mix(hashes) >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[known]), len(self.hashes) - 1)
        hit = (self.hashes[place] == hashes[known]) & (self.sizes[place] == size)
        out[known[hit]] = self.scores[place[hit]]
        return out


def _count_long(word: bytes, model: UnigramModel) -> int:
    """Tokens in the most probable segmentation of one long word, whose pieces are all found before it is scored."""
    longest = int(model.sizes.max(initial=1))
    data = np.frombuffer(word, np.uint8).astype(np.uint64) + np.uint64(1)
    score, tokens = [0.0], [0]
    for first in range(0, len(data), LONG_STEP):
        last = min(first + LONG_STEP, len(data))
        start = np.arange(max(first - longest, 0), last)
        hashes, found = np.zeros(len(start), np.uint64), []
        for size in range(1, longest + 1):
            start = start[: np.searchsorted(start, last - size, "right")]
            hashes = hashes[: len(start)] * _BASE + data[start + size - 1]
            pieces = model.score(hashes, size)
            hit = np.flatnonzero((pieces > -np.inf) & (start + size > first))
            found.append((start[hit] + size, np.full(len(hit), size), pieces[hit]))
        end, size, piece = (np.concatenate(part) for part in zip(*found, strict=True))
        order = np.lexsort((size, end))
        cut = np.searchsorted(end[order], np.arange(first + 1, last + 2)).tolist()
        size, piece = size[order].tolist(), piece[order].tolist()
        for at in range(first + 1, last + 1):
            best, number = score[at - 1] + BYTE_SCORE, tokens[at - 1] + 1
            for i in range(cut[at - first - 1], cut[at - first]):
                total, n = score[at - size[i]] + piece[i], tokens[at - size[i]] + 1
                if total > best + 1e-9 or (total > best - 1e-9 and n < number):
                    best, number = total, n
            score.append(best)
            tokens.append(number)
    return tokens[-1]


def count_tokens(words: list[bytes], model: UnigramModel) -> np.ndarray:
    """Tokens in the most probable segmentation of each distinct word; of equally probable ones, the shortest."""
    out = np.zeros(len(words), np.int64)
    long = np.array([len(w) > LONG_WORD for w in words], bool)
    for i in np.flatnonzero(long):
        out[i] = _count_long(words[i], model)
    out[~long] = _count_shared([w for w, alone in zip(words, long, strict=True) if not alone], model)
    return out


def _count_shared(words: list[bytes], model: UnigramModel) -> np.ndarray:
    """As ``count_tokens``, with each prefix that several words share scored once."""
    size = np.array([len(w) for w in words])
    order = np.argsort(-size, kind="stable")  # at each depth, the words that reach it come first
    data = np.frombuffer(b"".join(words), np.uint8)
    start = (np.cumsum(size) - size)[order]
    alive = len(words) - np.searchsorted(size[order][::-1], np.arange(1, size.max(initial=0) + 1))
    longest = int(model.sizes.max(initial=1))
    powers = np.cumprod(np.full(longest + 1, _BASE, np.uint64), dtype=np.uint64)
    # Per depth: each word's node, and each node's best score, its tokens and the hash of its prefix.
    node, score = [np.zeros(len(words), np.int64)], [np.zeros(1)]
    tokens, prefix = [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)]
    out = np.zeros(len(words), np.int64)
    for depth, count in enumerate(alive, 1):
        own = prefix[-1][node[-1][:count]] * _BASE + data[start[:count] + depth - 1] + np.uint64(1)
        hashes, example, nodes = np.unique(own, return_index=True, return_inverse=True)
        before = node[-1][example]
        best, number = score[-1][before] + BYTE_SCORE, tokens[-1][before] + 1
        for length in range(1, min(depth, longest) + 1):
            before = node[-length][example]
            piece = model.score(hashes - prefix[-length][before] * powers[length - 1], length)
            total, n = score[-length][before] + piece, tokens[-length][before] + 1
            better = (total > best + 1e-9) | ((total > best - 1e-9) & (n < number))
            best, number = np.where(better, total, best), np.where(better, n, number)
        node.append(nodes)
        score.append(best)
        tokens.append(number)
        prefix.append(hashes)
        if depth > longest:
            node[depth - longest - 1] = score[depth - longest - 1] = prefix[depth - longest - 1] = tokens[depth - longest - 1] = None
        ended = np.arange(alive[depth] if depth < len(alive) else 0, count)
        out[order[ended]] = number[nodes[ended]]
    return out


def _count(model: UnigramModel):
    mark = _SPACE.encode()

    def emit(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in series:
            counts = np.zeros(len(texts), np.int64)
            for block in word_blocks(texts, TRIE_BYTES):
                _, first, word = np.unique(block.hashes(), return_index=True, return_inverse=True)
                raw = block.data.tobytes()
                words = [mark + raw[a:b] for a, b in zip(block.start[first].tolist(), block.end[first].tolist(), strict=True)]
                if words:
                    sums = np.concatenate(([0], np.cumsum(count_tokens(words, model)[word])))
                    counts[block.rows] = sums[block.bounds[1:]] - sums[block.bounds[:-1]]
            yield pa.array(counts)

    return emit


def with_token_counts(docs: DataFrame, model: UnigramModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens in the whole text; 0 if it is null or has no word."""
    count = F.arrow_udf(_count(model), "long", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    return docs.drop("n_tokens").withColumn("n_tokens", count(text_col))
