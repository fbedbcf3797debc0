"""Fast exact encoding with public tokenizers: equal words are encoded once.

Both tokenizers used here never join a space-separated word with the text
before it, so a text's tokens are those of its words in order. A batch of texts
is cut into words, each distinct word is encoded once, and the results are
looked up. Texts with runs of white space, where this doesn't hold, are encoded
whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space, in RE2's syntax.
LOOSE_SPACE = r" [\pZ\x09-\x0D\x1C-\x1F\x85]|[\pZ\x09-\x0D\x1C-\x1F\x85] "


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all items of the slices that ``starts`` and ``sizes`` describe, in order."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For texts cut at spaces: each text's number of words, every word's code, the distinct words."""
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    return (
        pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64),
        coded.indices.to_numpy(zero_copy_only=False),
        coded.dictionary.to_pylist(),
    )


def byte_bpe_tokens(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The bytes of every plain token and the text of every special one, with their ids.

    ``path`` is a byte-level BPE vocabulary in the ``tokenizers`` JSON format.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Bytes that don't print are written as the characters from 256 on, in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        bytes(byte[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return ranks, special


def byte_bpe(path: str, special_strings: bool = True) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """An encoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    It takes texts without nulls and returns all ids, one text after the other,
    and the number of ids of each text. Special strings within a text become
    their special token, which is that library's default, or stay text.
    """
    import tiktoken

    ranks, special = byte_bpe_tokens(path)
    if not special_strings:
        special = {}
    encoding = tiktoken.Encoding(
        "byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special
    )
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)

    def whole(text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, allowed_special="all")

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        for string in special:
            loose = pc.or_(loose, pc.match_substring(texts, string))
        loose = loose.to_numpy(zero_copy_only=False)
        n_words, codes, words = distinct_words(pc.if_else(pa.array(loose), "", texts))
        # A text's first word has no space before it; such words get codes of their own.
        first = np.cumsum(n_words) - n_words
        heads, head_codes = np.unique(codes[first], return_inverse=True)
        codes = codes.astype(np.int64)
        codes[first] = len(words) + head_codes
        ids = whole(" " + " ".join(words))
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        stops = np.searchsorted(np.cumsum(lengths[ids]), ends) + 1
        alone = [whole(words[i]) for i in heads]
        sizes = np.concatenate([np.diff(stops, prepend=0), [len(x) for x in alone]]).astype(np.int64)
        ids = np.concatenate([ids, *alone])
        starts = np.cumsum(sizes) - sizes
        result = ids[ragged(starts[codes], sizes[codes])]
        counts = np.add.reduceat(sizes[codes], first) if len(first) else np.zeros(0, np.int64)
        if loose.any():
            parts = np.split(result, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(loose):
                parts[i] = whole(texts[i].as_py())
                counts[i] = len(parts[i])
            result = np.concatenate(parts)
        return result, counts

    return encode


#: The character that stands for a space in pieces.
MARK = "\u2581"
#: Texts with these are encoded whole by a ``sentencepiece`` model.
LOOSE_PIECES = f"^ |  | $|{MARK}"


def words_stand_alone(model) -> bool:
    """Whether a ``sentencepiece`` model keeps spaces at word starts only and leaves characters as they are."""
    return model.normalize("\ufb01 \u2460") == f"{MARK}\ufb01{MARK}\u2460" and not any(
        MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size())
    )


def piece_counts(path: str) -> Callable[[pa.Array], np.ndarray]:
    """A counter of the ids that a ``sentencepiece`` model gives each text, without added tokens.

    A word is counted alone if the model keeps spaces at word starts only and
    leaves characters as they are; otherwise every text is encoded whole.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    by_word = words_stand_alone(model)

    def sizes(texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, model.encode(texts, num_threads=1)), np.int64, len(texts))

    def count(texts: pa.Array) -> np.ndarray:
        if not by_word:
            return sizes(texts.to_pylist())
        loose = pc.match_substring_regex(texts, LOOSE_PIECES).to_numpy(zero_copy_only=False)
        n_words, codes, words = distinct_words(pc.if_else(pa.array(loose), "", texts))
        totals = np.add.reduceat(sizes(words)[codes], np.cumsum(n_words) - n_words)
        totals[loose] = sizes(texts.filter(pa.array(loose)).to_pylist())
        return totals

    return count


def piece_ids(path: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """An encoder for a ``sentencepiece`` model: all ids and the number of ids of each text.

    Words are encoded alone under the conditions of :func:`piece_counts`.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    by_word = words_stand_alone(model)

    def encoded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not by_word:
            return encoded(texts.to_pylist())
        loose = pc.match_substring_regex(texts, LOOSE_PIECES).to_numpy(zero_copy_only=False)
        n_words, codes, words = distinct_words(pc.if_else(pa.array(loose), "", texts))
        ids, sizes = encoded(words)
        result = ids[ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
        counts = np.add.reduceat(sizes[codes], np.cumsum(n_words) - n_words) if len(texts) else sizes
        if loose.any():
            parts = np.split(result, np.cumsum(counts)[:-1])
            ids, sizes = encoded(texts.filter(pa.array(loose)).to_pylist())
            for i, part in zip(np.flatnonzero(loose), np.split(ids, np.cumsum(sizes)[:-1])):
                parts[i] = part
            counts[loose] = sizes
            result = np.concatenate(parts)
        return result, counts

    return encode
