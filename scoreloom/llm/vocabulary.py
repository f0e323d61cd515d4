"""Byte-level BPE vocabularies: loading, and batched pre-tokenization, encoding and decoding."""

import base64
import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from scoreloom.llm.texts import SPACE, classify_bytes

# The pre-tokenization pattern these vocabularies were trained with. `find_pretoken_offsets` finds its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum lookbehind and lookahead, in characters, needed to decide whether a match starts at a given position.
SPLIT_CONTEXT = 4

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE_RANK = 1 << 24
_LONG_PRETOKEN_THRESHOLD = 64


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokens(path: Path | str) -> list[bytes]:
    """Read the tokens from a ``.tiktoken`` file, ordered by rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def find_pretoken_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each ``SPLIT_PATTERN`` match within each text, followed by ``len(data)``."""
    char_classes = classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + SPLIT_CONTEXT, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary[: len(data) + 1].copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != ord(" "))

    # Split off the last whitespace character before non-whitespace. A plain space is prefixed to the next pre-token;
    # any other whitespace character becomes its own pre-token.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1 : len(data)]
    )
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start)


class Vocabulary:
    """BPE tokens indexed by id, and merge rules ``(left id, right id, rank, merged id)``. Lower ranks merge first."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int, int, int]],
        whole_pieces: bool,
    ) -> None:
        """If ``whole_pieces`` is set, pre-tokens already in the vocabulary are encoded directly, ignoring merges."""
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        left, right, rank, merged = np.array(merges, np.int64).reshape(-1, 4).T
        self.tokens = pa.array(tokens, pa.binary())
        self.whole_pieces = whole_pieces
        self.byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = pd.Index(left * len(tokens) + right)
        self.ranks = np.append(rank, _NO_MERGE_RANK).astype(np.int32)
        self.merged = np.zeros(rank.max(initial=0) + 1, np.int32)
        self.merged[rank] = merged

    @classmethod
    def from_ranks(cls, path: Path | str) -> "Vocabulary":
        """Load a ``.tiktoken`` file. Any two tokens can merge if their concatenation is also a token."""
        tokens = read_tokens(path)
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        merges = [
            (token_to_id[token[:split]], token_to_id[token[split:]], rank, rank)
            for rank, token in enumerate(tokens)
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        return cls(tokens, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, path: Path | str) -> "Vocabulary":
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Special tokens are treated as ordinary text."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        if model["type"] != "BPE" or spec["normalizer"] or not is_supported:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # The format stores visible bytes as their Latin-1 characters and remaps the others to U+0100 and up.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        vocab = model["vocab"]
        tokens = [
            token.translate(byte_decoder).encode("latin-1")
            for token in sorted(vocab, key=vocab.get)
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        ]
        return cls(tokens, merges, whole_pieces=model.get("ignore_merges", False))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode sanitized texts, returning the flattened token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        starts = find_pretoken_offsets(data, offsets)
        ids, pretoken_offsets = self.encode_pieces(binary_array(data, starts))
        return ids, pretoken_offsets[np.searchsorted(starts, offsets)]

    def encode_pieces(self, pretokens: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning the flattened token ids and offsets. Each distinct pre-token is merged once."""
        pretokens = pretokens.dictionary_encode()
        data, offsets = flatten_bytes(pretokens.dictionary)
        # Each token id is stored at the position of its first byte, and its remaining positions are set to -1.
        token_ids = self.byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        needs_merge = lengths > 1
        if self.whole_pieces:
            vocab_ids = (
                pc.index_in(pretokens.dictionary, self.tokens).fill_null(-1).to_numpy()
            )
            in_vocab = needs_merge & (vocab_ids >= 0)
            token_ids[concat_ranges(starts[in_vocab], lengths[in_vocab])] = -1
            token_ids[starts[in_vocab]] = vocab_ids[in_vocab]
            needs_merge &= ~in_vocab
        is_short = needs_merge & (lengths <= _LONG_PRETOKEN_THRESHOLD)
        self._merge_together(token_ids, starts[is_short], lengths[is_short])
        for i in np.flatnonzero(needs_merge & ~is_short):
            self._merge_by_heap(token_ids[offsets[i] : offsets[i + 1]])
        is_token = token_ids >= 0
        counts = reduce_lists(is_token, offsets)
        indices = pretokens.indices.to_numpy()
        return token_ids[is_token][
            concat_ranges(counts_to_offsets(counts)[indices], counts[indices])
        ], counts_to_offsets(counts[indices])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[
            self.pairs.get_indexer(left.astype(np.int64) * len(self.tokens) + right)
        ]

    def _merge_together(
        self, token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized BPE merges to short pre-tokens, in place.

        Pre-tokens of equal length form a matrix. Each step merges one pair per row, removing one column.
        """
        positions = ranks = None
        for width in range(lengths.max(initial=0), 1, -1):
            new_positions = starts[lengths == width, None] + np.arange(width)
            new_ranks = np.full(new_positions.shape, _NO_MERGE_RANK, np.int32)
            pair_starts = new_positions[:, :-1].ravel()
            new_ranks[:, :-1] = self._rank(
                token_ids[pair_starts], token_ids[pair_starts + 1]
            ).reshape(-1, width - 1)
            positions = (
                new_positions
                if positions is None
                else np.concatenate([positions, new_positions])
            )
            ranks = new_ranks if ranks is None else np.concatenate([ranks, new_ranks])

            best_col = ranks.argmin(axis=1)
            positions = positions.ravel()
            ranks = ranks.ravel()
            merge_idx = np.arange(len(best_col)) * width + best_col
            can_merge = ranks[merge_idx] != _NO_MERGE_RANK
            merge_idx = merge_idx[can_merge]
            best_col = best_col[can_merge]
            token_ids[positions[merge_idx]], token_ids[positions[merge_idx + 1]] = (
                self.merged[ranks[merge_idx]],
                -1,
            )
            with_prev = merge_idx[best_col > 0]
            with_next = merge_idx[best_col < width - 2]
            ranks[merge_idx] = _NO_MERGE_RANK
            ranks[with_prev - 1] = self._rank(
                token_ids[positions[with_prev - 1]], token_ids[positions[with_prev]]
            )
            ranks[with_next] = self._rank(
                token_ids[positions[with_next]], token_ids[positions[with_next + 2]]
            )
            keep_mask = np.repeat(can_merge, width)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask].reshape(-1, width - 1)
            ranks = ranks[keep_mask].reshape(-1, width - 1)

    def _merge_by_heap(self, token_ids: np.ndarray) -> None:
        """Merge one long pre-token in place in O(n log n), using a linked list and a min-heap of candidate merges."""
        ids, size = token_ids.tolist(), len(token_ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(token_ids[:-1], token_ids[1:]).tolist(), _NO_MERGE_RANK]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right], ranks[pos] = (
                int(self.merged[rank]),
                -1,
                _NO_MERGE_RANK,
                _NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = ids[left] * len(self.tokens) + ids[next_pos[left]]
                    ranks[left] = (
                        int(self.ranks[self.pairs.get_loc(pair)])
                        if pair in self.pairs
                        else _NO_MERGE_RANK
                    )
                    if ranks[left] != _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left))
        token_ids[:] = ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if it contains an out-of-vocabulary id."""
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        data, token_offsets = flatten_bytes(
            self.tokens.take(np.where(in_vocab, ids, 0).astype(np.int32))
        )
        decoded = binary_array(data, token_offsets[offsets])
        if in_vocab.all():
            return decoded
        return pc.if_else(
            np.isin(np.arange(len(decoded)), parent_indices(offsets)[~in_vocab]),
            None,
            decoded,
        )
